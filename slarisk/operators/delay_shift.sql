-- Least known delay of the current history and the shift abs(min) + 1.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT min(delay_hours)::DOUBLE AS min_delay_hours, (abs(min(delay_hours)) + 1)::DOUBLE AS shift
FROM cur
