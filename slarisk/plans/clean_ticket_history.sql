-- The current history with one spelling per value and consistent flags.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), labelled AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(urgency, '(?i)[\s\pZ\x{85}]*no emergency[\s\pZ\x{85}]*') THEN 'No emergency'
         WHEN regexp_full_match(urgency, '(?i)[\s\pZ\x{85}]*urgency[\s\pZ\x{85}]*') THEN 'Urgency'
         WHEN regexp_full_match(urgency, '(?i)[\s\pZ\x{85}]*emergency[\s\pZ\x{85}]*') THEN 'Emergency'
         WHEN urgency_level = 0 THEN 'No emergency'
         WHEN urgency_level = 1 THEN 'Urgency'
         WHEN urgency_level = 2 THEN 'Emergency' END AS urgency,
    regexp_replace(macro_category, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS macro_category,
    regexp_replace(management, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS management,
    CASE WHEN NOT isnan(delay_hours) THEN delay_hours END AS delay_hours)
  FROM cur
)
SELECT ticket_id, building_id, urgency,
       CASE urgency WHEN 'No emergency' THEN 0 WHEN 'Urgency' THEN 1 WHEN 'Emergency' THEN 2 END AS urgency_level,
       nullif(lower(macro_category), '') AS macro_category,
       nullif(upper(management), '') AS management,
       CASE WHEN sla_hours IN (0.75, 1, 2, 3, 5, 12, 24, 240) THEN sla_hours END AS sla_hours,
       opening_month, month_sin, month_cos, dow_sin, dow_cos, hour_sin, hour_cos, delay_hours,
       CASE WHEN delay_hours > 0 THEN 1 WHEN delay_hours <= 0 THEN 0 WHEN is_delayed IN (0, 1) THEN is_delayed END AS is_delayed
FROM labelled
