-- The fifteen buildings with most flagged tickets, ties to the smaller id.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT (row_number() OVER (ORDER BY tickets DESC, building_id))::INTEGER AS rank,
       building_id, CAST(building_id AS VARCHAR) AS building_label, tickets, breach_rate
FROM (
  SELECT building_id, count(is_delayed)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate
  FROM cur WHERE building_id IS NOT NULL GROUP BY building_id
)
QUALIFY rank <= 15
