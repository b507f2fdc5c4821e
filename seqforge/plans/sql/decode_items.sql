-- Slot labels and top-10 indices decoded to item tokens ([UNK] for 0 and unknown indices).
WITH stripped AS (
    SELECT line_no, line,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s
    FROM count_lines
), valid AS (
    SELECT line_no, regexp_extract(s, '^\(([0-9]+), ([0-9]+)\)$', 1) AS token,
           CAST(regexp_extract(s, '^\(([0-9]+), ([0-9]+)\)$', 2) AS BIGINT) AS cnt
    FROM stripped WHERE regexp_full_match(s, '\(([0-9]+), ([0-9]+)\)')
), tokens AS (
    SELECT token, min(line_no) AS first_line FROM valid
    WHERE NOT regexp_full_match(token, '0+') GROUP BY token
), vocab AS (
    SELECT token, row_number() OVER (ORDER BY first_line) AS idx FROM tokens
), top AS (
    SELECT slot_id, label, list_transform(list_sort(list_transform(logits, lambda x, i: {'s': -CAST(x AS DOUBLE), 'i': CAST(i - 1 AS BIGINT)}))[1:10], lambda t: t.i) AS top FROM slot_logits
), elems AS (
    SELECT slot_id, unnest(top) AS i, generate_subscripts(top, 1) AS k FROM top
), decoded AS (
    SELECT e.slot_id, list(coalesce(v.token, '[UNK]') ORDER BY e.k) AS top_tokens
    FROM elems e LEFT JOIN vocab v ON v.idx = e.i AND e.i > 0 GROUP BY e.slot_id
)
SELECT t.slot_id, coalesce(v.token, '[UNK]') AS label_token, d.top_tokens
FROM top t JOIN decoded d USING (slot_id) LEFT JOIN vocab v ON v.idx = t.label AND t.label > 0
