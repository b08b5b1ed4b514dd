-- Request values unseen in the current history, and invalid labels, one row per request and dimension.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT request_id, 'category' AS dimension, macro_category AS value FROM requests
WHERE macro_category IS NOT NULL
  AND macro_category NOT IN (SELECT macro_category FROM cur WHERE macro_category IS NOT NULL)
UNION ALL
SELECT request_id, 'contractor', management FROM requests
WHERE coalesce(management, 'UNK') NOT IN (SELECT coalesce(management, 'UNK') FROM cur)
UNION ALL
SELECT request_id, 'building', CAST(building_id AS VARCHAR) FROM requests
WHERE building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM cur WHERE building_id IS NOT NULL)
UNION ALL
SELECT request_id, 'urgency', urgency FROM requests
WHERE (urgency IN ('No emergency', 'Urgency', 'Emergency')) IS NOT TRUE
UNION ALL
SELECT request_id, 'sla_label', sla_label FROM requests
WHERE (sla_label IN ('45 min (0.75h)', '60 min (1h)', '120 min (2h)', '3h', '5h', '12h', '24h', '10 days (240h)')) IS NOT TRUE
