-- The persistent current-ticket table after all batches: the latest version of every ticket.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT ticket_id, building_id, urgency, urgency_level, macro_category, management, sla_hours,
       opened_at, closed_at, delay_hours, is_delayed, updated_at
FROM cur
