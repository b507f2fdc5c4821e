-- Next-item labels mapped to vocabulary indices; unknown labels give 0.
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
)
SELECT r.sample_id, CAST(coalesce(v.idx, 0) AS BIGINT) AS label_idx
FROM next_item_records r LEFT JOIN vocab v ON v.token = CAST(r.label[1] AS VARCHAR)
WHERE len(r.label) = 1
