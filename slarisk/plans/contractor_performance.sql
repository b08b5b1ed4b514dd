-- Per building, contractors with at least five flagged tickets, ranked by breach rate.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, management, tickets, breach_rate,
       (row_number() OVER (PARTITION BY building_id ORDER BY breach_rate, management))::INTEGER AS rank
FROM (
  SELECT building_id, management, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
  FROM cur
  WHERE building_id IS NOT NULL AND management IS NOT NULL
  GROUP BY building_id, management
  HAVING count(is_delayed) >= 5
)
