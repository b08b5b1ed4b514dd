-- Current emergency electrical tickets.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT ticket_id, building_id, macro_category, urgency_level, delay_hours, is_delayed
FROM cur
WHERE macro_category = 'el' AND urgency_level = 2
