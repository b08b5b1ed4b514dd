-- Daily breach counts by urgency level over current ticket versions (UTC opening dates).
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT DATE '1970-01-01' + (epoch_us(opened_at) // 86400000000)::INTEGER AS opening_date, urgency_level,
       count(is_delayed)::BIGINT AS tickets,
       (count(*) FILTER (WHERE is_delayed = 1))::BIGINT AS breached,
       CASE WHEN count(is_delayed) > 0
            THEN 100.0::DOUBLE * (count(*) FILTER (WHERE is_delayed = 1)) / count(is_delayed) END AS breach_rate
FROM cur
WHERE urgency_level IS NOT NULL
GROUP BY 1, 2
