-- The ten latest closed tickets of each request's building, category and urgency level.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT r.request_id,
       (row_number() OVER (PARTITION BY r.request_id ORDER BY t.opened_at DESC NULLS LAST, t.ticket_id))::INTEGER AS rank,
       t.ticket_id, t.management, t.sla_hours, t.opened_at, t.delay_hours, t.is_delayed
FROM requests r
JOIN cur t ON t.building_id = r.building_id AND t.macro_category = r.macro_category AND t.closed_at IS NOT NULL
  AND t.urgency_level = CASE r.urgency WHEN 'No emergency' THEN 0 WHEN 'Urgency' THEN 1 WHEN 'Emergency' THEN 2 END
QUALIFY rank <= 10
