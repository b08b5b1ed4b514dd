-- Breach rate per building and contractor, next to the mean rate of each ticket's cohort and the portfolio's rate.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), rated AS (
  SELECT building_id, management, is_delayed,
         avg(is_delayed) OVER (PARTITION BY macro_category, urgency_level) AS cohort_rate,
         avg(is_delayed) OVER () AS all_rate
  FROM cur WHERE is_delayed IS NOT NULL
), valued AS (
  SELECT 'building' AS dimension, building_id::VARCHAR AS value, * FROM rated WHERE building_id IS NOT NULL
  UNION ALL SELECT 'contractor', management, * FROM rated WHERE management IS NOT NULL
)
SELECT dimension, value, count(*)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       100.0::DOUBLE * avg(cohort_rate) AS expected_rate, 100.0::DOUBLE * max(all_rate) AS portfolio_rate
FROM valued GROUP BY dimension, value
