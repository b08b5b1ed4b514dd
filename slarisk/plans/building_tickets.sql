-- Current tickets of the building with most current tickets (ties to the smaller id).
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT ticket_id, building_id, urgency, macro_category, management, sla_hours, delay_hours, is_delayed
FROM cur
WHERE building_id = (
  SELECT building_id FROM cur WHERE building_id IS NOT NULL
  GROUP BY building_id ORDER BY count(*) DESC, building_id LIMIT 1
)
