-- Contractors with at least five flagged tickets, ranked by breach rate.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT management, tickets, breach_rate, mean_delay_hours, buildings,
       (row_number() OVER (ORDER BY breach_rate, management))::INTEGER AS rank
FROM (
  SELECT management, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate,
         avg(CASE WHEN delay_hours < 0 THEN 0.0::DOUBLE ELSE delay_hours END) AS mean_delay_hours, count(DISTINCT building_id)::BIGINT AS buildings
  FROM cur WHERE management IS NOT NULL GROUP BY management
  HAVING count(is_delayed) >= 5
)
