-- Flagged tickets, breach rate and mean floored delay per opening weekday and hour.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT opening_dow, opening_hour, count(is_delayed)::BIGINT AS tickets,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate, avg(CASE WHEN delay_hours < 0 THEN 0.0::DOUBLE ELSE delay_hours END) AS mean_delay_hours
FROM cur
WHERE opening_dow IS NOT NULL AND opening_hour IS NOT NULL
GROUP BY opening_dow, opening_hour
