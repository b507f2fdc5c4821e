-- Parsed item-count lines: last valid count and first valid line per id token.
WITH stripped AS (
    SELECT line_no, line,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s
    FROM count_lines
), valid AS (
    SELECT line_no, regexp_extract(s, '^\(([0-9]+), ([0-9]+)\)$', 1) AS token,
           CAST(regexp_extract(s, '^\(([0-9]+), ([0-9]+)\)$', 2) AS BIGINT) AS cnt
    FROM stripped WHERE regexp_full_match(s, '\(([0-9]+), ([0-9]+)\)')
)
SELECT token, arg_max(cnt, line_no) AS cnt, min(line_no) AS first_line FROM valid GROUP BY token
