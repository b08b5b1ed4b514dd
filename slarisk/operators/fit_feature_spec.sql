-- The encoding state fitted on the current history: vocabularies by code point, buildings numerically, shift.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
)
SELECT list_sort(list(DISTINCT coalesce(management, 'UNK'))) AS contractors,
       coalesce(list_sort(list(DISTINCT macro_category) FILTER (WHERE macro_category IS NOT NULL)), []::VARCHAR[]) AS categories,
       coalesce(list_sort(list(DISTINCT building_id) FILTER (WHERE building_id IS NOT NULL)), []::BIGINT[]) AS buildings,
       (abs(min(delay_hours)) + 1)::DOUBLE AS shift
FROM cur
