-- Flagged tickets and breach rate per urgency.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT urgency, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
FROM cur
WHERE urgency IS NOT NULL
GROUP BY urgency

