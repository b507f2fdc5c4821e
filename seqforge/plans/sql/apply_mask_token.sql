-- Encoded cloze records with [MASK] at the first c stored positions (c = positive weights).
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
), mask AS (SELECT count(*) + 1 AS idx FROM vocab), good AS (
    SELECT * FROM cloze_records
    WHERE len(input_ids) = 200 AND len(input_mask) = 200
      AND len(masked_lm_positions) = CASE WHEN split = 'train' THEN 40 ELSE 1 END
      AND len(masked_lm_ids) = CASE WHEN split = 'train' THEN 40 ELSE 1 END
      AND len(masked_lm_weights) = CASE WHEN split = 'train' THEN 40 ELSE 1 END
      AND split IN ('train', 'val', 'test')
      AND len(list_filter(masked_lm_positions, lambda p: p < 0 OR p >= 200)) = 0
), elems AS (
    SELECT sample_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) AS pos FROM good
), encoded AS (
    SELECT e.sample_id, list(coalesce(v.idx, 0) ORDER BY e.pos) AS ids
    FROM elems e LEFT JOIN vocab v ON v.token = CAST(e.id AS VARCHAR) GROUP BY e.sample_id
), live AS (
    SELECT sample_id, masked_lm_positions AS positions, masked_lm_weights AS weights,
           masked_lm_positions[1 : len(list_filter(masked_lm_weights, lambda w: w > 0))] AS live
    FROM good
), enc_elems AS (
    SELECT e.sample_id, e.pos, coalesce(v.idx, 0) AS idx
    FROM elems e LEFT JOIN vocab v ON v.token = CAST(e.id AS VARCHAR)
), masked AS (
    SELECT e.sample_id,
           list(CASE WHEN list_contains(l.live, CAST(e.pos - 1 AS BIGINT)) THEN k.idx ELSE e.idx END
                ORDER BY e.pos) AS ids
    FROM enc_elems e JOIN live l USING (sample_id), mask k GROUP BY e.sample_id
), slots AS (
    SELECT sample_id, unnest(positions) AS p, generate_subscripts(positions, 1) AS slot FROM live
), labels AS (
    SELECT s.sample_id, list(coalesce(e.idx, 0) ORDER BY s.slot) AS ids
    FROM slots s LEFT JOIN enc_elems e ON e.sample_id = s.sample_id AND e.pos = s.p + 1
    GROUP BY s.sample_id
)
SELECT l.sample_id, m.ids AS input_ids, l.positions AS masked_lm_positions,
       b.ids AS masked_lm_ids, l.weights AS masked_lm_weights
FROM live l JOIN masked m USING (sample_id) JOIN labels b USING (sample_id)
