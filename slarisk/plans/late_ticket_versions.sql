-- Ticket versions exported more than seven days after their closing (or opening) time.
WITH latest AS (SELECT ticket_id, max(updated_at) AS latest FROM tickets GROUP BY ticket_id)
SELECT DISTINCT t.ticket_id, t.updated_at, coalesce(t.closed_at, t.opened_at) AS event_at,
       (epoch_us(t.updated_at) - epoch_us(coalesce(t.closed_at, t.opened_at)))::DOUBLE / 3600000000 AS lag_hours,
       t.updated_at >= l.latest AS is_current
FROM tickets t JOIN latest l ON t.ticket_id = l.ticket_id
WHERE epoch_us(t.updated_at) - epoch_us(coalesce(t.closed_at, t.opened_at)) > 7 * 86400000000
