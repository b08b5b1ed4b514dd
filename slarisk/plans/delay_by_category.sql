-- Flagged tickets and breach rate per macro_category.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT macro_category, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
FROM cur
WHERE macro_category IS NOT NULL
GROUP BY macro_category
HAVING count(is_delayed) >= 100
