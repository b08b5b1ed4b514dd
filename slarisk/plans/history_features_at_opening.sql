-- Workload and past breach rate of each ticket's contractor and building when it opened.
WITH cur AS (
  SELECT ticket_id, coalesce(management, 'UNK') AS contractor, building_id, opened_at, closed_at, is_delayed FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), by_contractor AS (
  SELECT t.ticket_id,
         count(e.ticket_id) FILTER (WHERE (e.closed_at < t.opened_at) IS NOT TRUE) AS contractor_open,
         count(e.ticket_id) FILTER (WHERE e.closed_at < t.opened_at) AS contractor_finished,
         100.0::DOUBLE * avg(e.is_delayed) FILTER (WHERE e.closed_at < t.opened_at) AS contractor_breach_rate
  FROM cur t LEFT JOIN cur e ON e.contractor = t.contractor AND e.opened_at < t.opened_at
  GROUP BY t.ticket_id
), by_building AS (
  SELECT t.ticket_id,
         count(e.ticket_id) FILTER (WHERE (e.closed_at < t.opened_at) IS NOT TRUE) AS building_open,
         count(e.ticket_id) FILTER (WHERE e.closed_at < t.opened_at) AS building_finished,
         100.0::DOUBLE * avg(e.is_delayed) FILTER (WHERE e.closed_at < t.opened_at) AS building_breach_rate
  FROM cur t LEFT JOIN cur e ON e.building_id = t.building_id AND e.opened_at < t.opened_at
  WHERE t.building_id IS NOT NULL
  GROUP BY t.ticket_id
)
SELECT * FROM by_contractor LEFT JOIN by_building USING (ticket_id)
