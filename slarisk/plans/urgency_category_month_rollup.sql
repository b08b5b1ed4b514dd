-- Breach rates rolled up from (level, category, month) to the grand total.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT (3 - grouping(urgency_level) - grouping(macro_category) - grouping(opening_month))::INTEGER AS grouping_level,
       urgency_level, macro_category, opening_month,
       count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
FROM cur
WHERE urgency_level IS NOT NULL AND macro_category IS NOT NULL
GROUP BY ROLLUP (urgency_level, macro_category, opening_month)
