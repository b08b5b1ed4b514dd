-- Flagged tickets and breach rate per opening_month.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT opening_month, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
FROM cur
WHERE opening_month IS NOT NULL
GROUP BY opening_month

