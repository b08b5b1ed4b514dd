-- Display name of every category code of the current history.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT macro_category,
       CASE macro_category
         WHEN 'ar' THEN 'Architecture' WHEN 'av' THEN 'Audio-Video' WHEN 'ce' THEN 'Summer Climate'
         WHEN 'ci' THEN 'Winter Climate' WHEN 'el' THEN 'Electrical' WHEN 'ie' THEN 'Elevators'
         WHEN 'is' THEN 'Water-Sanitary' WHEN 'me' THEN 'Edile (Masonry)' WHEN 'ms' THEN 'Window Frames'
         WHEN 'mv' THEN 'Green areas' WHEN 'pu' THEN 'Cleaning' ELSE 'General' END AS category_name
FROM (SELECT DISTINCT macro_category FROM cur WHERE macro_category IS NOT NULL)
