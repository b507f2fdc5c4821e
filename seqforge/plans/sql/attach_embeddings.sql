-- Item vector of every filled position of stored cloze inputs.
WITH pos AS (
    SELECT sample_id, input_ids, unnest(input_mask) AS m,
           generate_subscripts(input_mask, 1) - 1 AS pos
    FROM cloze_records
)
SELECT p.sample_id, CAST(p.pos AS INTEGER) AS pos, p.input_ids[p.pos + 1] AS item_id, v.embedding
FROM pos p LEFT JOIN item_vectors v ON v.item_id = p.input_ids[p.pos + 1]
WHERE p.m = 1 AND p.pos < len(p.input_ids)
