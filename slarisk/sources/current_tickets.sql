-- The latest version of every ticket.
SELECT *
FROM tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
