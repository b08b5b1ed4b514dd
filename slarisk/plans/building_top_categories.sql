-- Per building, the eight categories with most flagged tickets.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, rank, macro_category, tickets, breach_rate
FROM (
  SELECT building_id, macro_category, count(is_delayed)::BIGINT AS tickets,
         100.0::DOUBLE * avg(is_delayed) AS breach_rate,
         (row_number() OVER (PARTITION BY building_id ORDER BY count(is_delayed) DESC, macro_category))::INTEGER AS rank
  FROM cur
  WHERE building_id IS NOT NULL AND macro_category IS NOT NULL
  GROUP BY building_id, macro_category
)
WHERE rank <= 8
