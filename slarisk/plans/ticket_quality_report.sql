-- Raw ticket rows failing each data-quality check.
WITH t AS (
  SELECT tk.*, r.building_id IS NOT NULL AS registered,
         tk.urgency IN ('No emergency', 'Urgency', 'Emergency') AS label_ok,
         tk.urgency_level IN (0, 1, 2) AS level_ok
  FROM tickets tk LEFT JOIN (SELECT DISTINCT building_id FROM buildings) r ON tk.building_id = r.building_id
)
SELECT 'building_null' AS "check", count(*) FILTER (WHERE building_id IS NULL)::BIGINT AS failing FROM t
UNION ALL SELECT 'building_unknown', count(*) FILTER (WHERE building_id IS NOT NULL AND NOT registered) FROM t
UNION ALL SELECT 'urgency_label', count(*) FILTER (WHERE label_ok IS NOT TRUE) FROM t
UNION ALL SELECT 'urgency_level', count(*) FILTER (WHERE level_ok IS NOT TRUE) FROM t
UNION ALL SELECT 'urgency_mismatch', count(*) FILTER (WHERE label_ok AND level_ok AND
  CASE urgency WHEN 'No emergency' THEN 0 WHEN 'Urgency' THEN 1 ELSE 2 END <> urgency_level) FROM t
UNION ALL SELECT 'category_null', count(*) FILTER (WHERE macro_category IS NULL) FROM t
UNION ALL SELECT 'category_unknown', count(*) FILTER (WHERE macro_category IS NOT NULL AND macro_category NOT IN
  ('ar', 'av', 'ce', 'ci', 'el', 'ie', 'is', 'me', 'ms', 'mv', 'pu')) FROM t
UNION ALL SELECT 'contractor_null', count(*) FILTER (WHERE management IS NULL) FROM t
UNION ALL SELECT 'sla_value', count(*) FILTER (WHERE (sla_hours IN (0.75, 1, 2, 3, 5, 12, 24, 240)) IS NOT TRUE) FROM t
UNION ALL SELECT 'open', count(*) FILTER (WHERE closed_at IS NULL) FROM t
UNION ALL SELECT 'flag_mismatch', count(*) FILTER (WHERE delay_hours IS NOT NULL AND is_delayed IS NOT NULL
  AND is_delayed <> CASE WHEN delay_hours > 0 THEN 1 ELSE 0 END) FROM t
UNION ALL SELECT 'closed_before_open', count(*) FILTER (WHERE closed_at < opened_at) FROM t
