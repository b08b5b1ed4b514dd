-- Tickets exported more than once: rows, versions, exact repeats and the columns that changed
-- (null counting as a value of its own).
WITH whole AS (
  SELECT ticket_id, count(DISTINCT t) AS distinct_rows
  FROM (SELECT ticket_id, tickets AS t FROM tickets)
  GROUP BY ticket_id
)
SELECT tickets.ticket_id, count(*)::BIGINT AS rows, count(DISTINCT updated_at)::BIGINT AS versions,
  (count(*) - any_value(whole.distinct_rows))::BIGINT AS exact_repeats,
  min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
  list_filter([
    CASE WHEN count(DISTINCT building_id) + max(CASE WHEN building_id IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'building_id' END,
    CASE WHEN count(DISTINCT closed_at) + max(CASE WHEN closed_at IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'closed_at' END,
    CASE WHEN count(DISTINCT delay_hours) + max(CASE WHEN delay_hours IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'delay_hours' END,
    CASE WHEN count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'description' END,
    CASE WHEN count(DISTINCT dow_cos) + max(CASE WHEN dow_cos IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'dow_cos' END,
    CASE WHEN count(DISTINCT dow_sin) + max(CASE WHEN dow_sin IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'dow_sin' END,
    CASE WHEN count(DISTINCT hour_cos) + max(CASE WHEN hour_cos IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'hour_cos' END,
    CASE WHEN count(DISTINCT hour_sin) + max(CASE WHEN hour_sin IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'hour_sin' END,
    CASE WHEN count(DISTINCT is_delayed) + max(CASE WHEN is_delayed IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'is_delayed' END,
    CASE WHEN count(DISTINCT macro_category) + max(CASE WHEN macro_category IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'macro_category' END,
    CASE WHEN count(DISTINCT management) + max(CASE WHEN management IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'management' END,
    CASE WHEN count(DISTINCT month_cos) + max(CASE WHEN month_cos IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'month_cos' END,
    CASE WHEN count(DISTINCT month_sin) + max(CASE WHEN month_sin IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'month_sin' END,
    CASE WHEN count(DISTINCT opened_at) + max(CASE WHEN opened_at IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'opened_at' END,
    CASE WHEN count(DISTINCT opening_dow) + max(CASE WHEN opening_dow IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'opening_dow' END,
    CASE WHEN count(DISTINCT opening_hour) + max(CASE WHEN opening_hour IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'opening_hour' END,
    CASE WHEN count(DISTINCT opening_month) + max(CASE WHEN opening_month IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'opening_month' END,
    CASE WHEN count(DISTINCT sla_hours) + max(CASE WHEN sla_hours IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'sla_hours' END,
    CASE WHEN count(DISTINCT urgency) + max(CASE WHEN urgency IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'urgency' END,
    CASE WHEN count(DISTINCT urgency_level) + max(CASE WHEN urgency_level IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'urgency_level' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM tickets JOIN whole ON tickets.ticket_id = whole.ticket_id
GROUP BY tickets.ticket_id
HAVING count(*) >= 2
