-- Ordinal code of every history building: its 0-based rank among distinct ids.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, (row_number() OVER (ORDER BY building_id) - 1)::INTEGER AS building_code
FROM (SELECT DISTINCT building_id FROM cur WHERE building_id IS NOT NULL)
