-- Headline totals of the current history.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT count(*)::BIGINT AS tickets,
       count(DISTINCT building_id)::BIGINT AS buildings,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       avg(CASE WHEN delay_hours < 0 THEN 0.0::DOUBLE ELSE delay_hours END) AS mean_delay_hours
FROM cur
