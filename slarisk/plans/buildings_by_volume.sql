-- All buildings by number of current tickets with a display label.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, building_id))::INTEGER AS rank,
       building_id, count(*)::BIGINT AS tickets,
       'Building ' || CAST(building_id AS VARCHAR) || ' (' || CAST(count(*) AS VARCHAR) || ' tickets)' AS label
FROM cur
WHERE building_id IS NOT NULL
GROUP BY building_id
