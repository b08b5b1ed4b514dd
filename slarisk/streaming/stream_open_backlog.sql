-- Open current tickets per building and the oldest opening among them.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, count(*)::BIGINT AS open_tickets, min(opened_at) AS oldest_opened_at
FROM cur
WHERE closed_at IS NULL AND building_id IS NOT NULL
GROUP BY building_id
