-- Cloze input ids mapped to vocabulary indices (0 for padding and unknown ids).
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
), elems AS (
    SELECT sample_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) AS pos
    FROM cloze_records
), encoded AS (
    SELECT e.sample_id, list(coalesce(v.idx, 0) ORDER BY e.pos) AS ids
    FROM elems e LEFT JOIN vocab v ON v.token = CAST(e.id AS VARCHAR) GROUP BY e.sample_id
)
SELECT r.sample_id, coalesce(x.ids, []::BIGINT[]) AS input_ids
FROM cloze_records r LEFT JOIN encoded x USING (sample_id)
