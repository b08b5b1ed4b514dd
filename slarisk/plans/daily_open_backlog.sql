-- Tickets open at the end of every day from the first to the last opening date (UTC days).
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), t AS (
  SELECT epoch_us(opened_at) // 86400000000 AS od, epoch_us(closed_at) // 86400000000 AS cd FROM cur
), days AS (
  SELECT unnest(range(min(od), max(od) + 1)) AS d FROM t
)
SELECT DATE '1970-01-01' + d::INTEGER AS day,
       (SELECT count(*) FROM t WHERE t.od <= days.d AND (t.cd IS NULL OR t.cd > days.d))::BIGINT AS open_tickets,
       (SELECT count(*) FROM t WHERE t.od = days.d)::BIGINT AS opened,
       (SELECT count(*) FROM t WHERE t.cd = days.d)::BIGINT AS closed
FROM days
