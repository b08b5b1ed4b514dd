-- The eight numeric model inputs of every current ticket as doubles.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT ticket_id, sla_hours::DOUBLE AS sla_hours, urgency_level::DOUBLE AS urgency_level,
       month_sin::DOUBLE AS month_sin, month_cos::DOUBLE AS month_cos, dow_sin::DOUBLE AS dow_sin,
       dow_cos::DOUBLE AS dow_cos, hour_sin::DOUBLE AS hour_sin, hour_cos::DOUBLE AS hour_cos
FROM cur
