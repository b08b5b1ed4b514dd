-- One-hot category indicators over the fitted category vocabulary; missing or unseen give zeros.
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), vocab AS (
  SELECT coalesce(list_sort(list(DISTINCT macro_category) FILTER (WHERE macro_category IS NOT NULL)), []::VARCHAR[]) AS v FROM cur
)
SELECT ticket_id,
       list_transform(vocab.v, lambda x: CASE WHEN x = cur.macro_category THEN 1 ELSE 0 END)::INTEGER[] AS indicators
FROM cur, vocab
