-- Vocabulary of an imported counts file: [UNK]=0, tokens by first valid line, [MASK]=N+1.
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
SELECT '[UNK]' AS token, CAST(0 AS BIGINT) AS idx
UNION ALL SELECT token, CAST(idx AS BIGINT) FROM vocab
UNION ALL SELECT '[MASK]', CAST(count(*) + 1 AS BIGINT) FROM vocab
