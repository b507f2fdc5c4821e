-- Records per split and full batches of 256.
SELECT split, count(*) AS rows, count(*) // 256 AS batches FROM cloze_records GROUP BY split
