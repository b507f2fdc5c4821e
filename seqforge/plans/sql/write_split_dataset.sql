-- Records per split folder of the published version.
SELECT split, count(*) AS rows FROM cloze_records
WHERE split IN ('train', 'val', 'test') GROUP BY split
