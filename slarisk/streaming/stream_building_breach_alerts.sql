-- Building-weeks (Monday-start UTC weeks of opening) with at least 25 breached current tickets.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), days AS (
  SELECT building_id, epoch_us(opened_at) // 86400000000 AS d FROM cur
  WHERE building_id IS NOT NULL AND is_delayed = 1
)
SELECT building_id, DATE '1970-01-01' + (d - (d + 3) % 7)::INTEGER AS week_start, count(*)::BIGINT AS breached
FROM days
GROUP BY 1, 2
HAVING count(*) >= 25
