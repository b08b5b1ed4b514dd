-- Flagged tickets, breach rate, mean floored delay and worst delay per SLA tier.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT sla_hours, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       avg(CASE WHEN delay_hours < 0 THEN 0.0::DOUBLE ELSE delay_hours END) AS mean_delay_hours, max(delay_hours)::DOUBLE AS max_delay_hours
FROM cur
WHERE sla_hours IS NOT NULL
GROUP BY sla_hours
