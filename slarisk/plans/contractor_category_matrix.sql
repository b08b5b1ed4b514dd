-- Breach rate and mean floored delay per contractor and category.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT management, macro_category, count(is_delayed)::BIGINT AS tickets,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate, avg(CASE WHEN delay_hours < 0 THEN 0.0::DOUBLE ELSE delay_hours END) AS mean_delay_hours
FROM cur
WHERE management IS NOT NULL AND macro_category IS NOT NULL
GROUP BY management, macro_category
HAVING count(is_delayed) > 0
