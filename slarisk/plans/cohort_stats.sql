-- All tickets, breach rate and mean floored delay per (category, urgency level) cohort.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT macro_category, urgency_level, count(*)::BIGINT AS tickets,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate, avg(CASE WHEN delay_hours < 0 THEN 0.0::DOUBLE ELSE delay_hours END) AS mean_delay_hours
FROM cur
WHERE macro_category IS NOT NULL AND urgency_level IS NOT NULL
GROUP BY macro_category, urgency_level
