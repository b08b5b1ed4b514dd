-- Building ids of current tickets missing from the register, null included.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, count(*)::BIGINT AS tickets, min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at
FROM cur
WHERE building_id IS NULL OR building_id NOT IN (SELECT building_id FROM buildings)
GROUP BY building_id
