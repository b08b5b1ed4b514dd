-- Shares of each value among current tickets and requests, and each dimension's distance.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), sides AS (
  SELECT 1 AS old, urgency, macro_category, management, building_id, opening_month, opening_dow, opening_hour,
         CASE sla_hours WHEN 0.75 THEN '45 min (0.75h)' WHEN 1 THEN '60 min (1h)' WHEN 2 THEN '120 min (2h)' WHEN 3 THEN '3h'
           WHEN 5 THEN '5h' WHEN 12 THEN '12h' WHEN 24 THEN '24h' WHEN 240 THEN '10 days (240h)' END AS sla_label
  FROM cur
  UNION ALL
  SELECT 0, urgency, macro_category, management, building_id, opening_month, opening_dow, opening_hour, sla_label FROM requests
), long AS (
  SELECT old, unnest([
    {'dimension': 'urgency', 'value': urgency}, {'dimension': 'sla_label', 'value': sla_label},
    {'dimension': 'macro_category', 'value': macro_category}, {'dimension': 'management', 'value': coalesce(management, 'UNK')},
    {'dimension': 'building_id', 'value': building_id::VARCHAR}, {'dimension': 'opening_month', 'value': opening_month::VARCHAR},
    {'dimension': 'opening_dow', 'value': opening_dow::VARCHAR}, {'dimension': 'opening_hour', 'value': opening_hour::VARCHAR}
  ], recursive := true)
  FROM sides
), shares AS (
  SELECT dimension, value, count(*) FILTER (old = 1) / (SELECT count(*) FROM cur)::DOUBLE AS history_share,
         count(*) FILTER (old = 0) / (SELECT count(*) FROM requests)::DOUBLE AS request_share
  FROM long GROUP BY dimension, value
)
SELECT *, sum(abs(history_share - request_share)) OVER (PARTITION BY dimension) / 2 AS distance FROM shares
