-- Score multiplier of every current ticket's urgency level.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT ticket_id, urgency_level,
       CASE urgency_level WHEN 0 THEN 1.0::DOUBLE WHEN 1 THEN 1.5::DOUBLE WHEN 2 THEN 2.0::DOUBLE END AS urgency_mult
FROM cur
