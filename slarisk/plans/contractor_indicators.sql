-- One-hot contractor indicators over the fitted contractor vocabulary (missing as UNK).
WITH cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), vocab AS (SELECT list_sort(list(DISTINCT coalesce(management, 'UNK'))) AS v FROM cur)
SELECT ticket_id, coalesce(management, 'UNK') AS contractor,
       list_transform(vocab.v, lambda x: CASE WHEN x = coalesce(cur.management, 'UNK') THEN 1 ELSE 0 END)::INTEGER[] AS indicators
FROM cur, vocab
