-- Selectable values per dimension with their 0-based positions.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT dimension, value,
       (row_number() OVER (PARTITION BY dimension ORDER BY num NULLS LAST, value) - 1)::INTEGER AS position
FROM (
  SELECT DISTINCT 'category' AS dimension, macro_category AS value, NULL::BIGINT AS num FROM cur WHERE macro_category IS NOT NULL
  UNION
  SELECT DISTINCT 'contractor', coalesce(management, 'UNK'), NULL::BIGINT FROM cur
  UNION
  SELECT DISTINCT 'building', CAST(building_id AS VARCHAR), building_id FROM cur WHERE building_id IS NOT NULL
)
