-- Flagged tickets and breach rate per building and opening month.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, opening_month, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
FROM cur
WHERE building_id IS NOT NULL AND opening_month IS NOT NULL
GROUP BY building_id, opening_month
