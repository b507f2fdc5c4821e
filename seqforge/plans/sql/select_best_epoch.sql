-- Early stopping on validation Recall@10 with patience 2, latest logged value per epoch.
WITH latest AS (
    SELECT run_id, epoch, arg_max(value, logged_at) AS value
    FROM train_history WHERE metric = 'val_recall_at_10' GROUP BY run_id, epoch
), vals AS (
    SELECT run_id, epoch, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM latest
), flagged AS (
    SELECT *, CASE WHEN v IS NOT NULL AND (prev_best IS NULL OR v > prev_best) THEN 1 ELSE 0 END
              AS improved
    FROM (SELECT *, max(v) OVER (PARTITION BY run_id ORDER BY epoch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
          FROM vals)
), grouped AS (
    SELECT *, sum(improved) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM flagged
), waits AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, grp ORDER BY epoch)
              - CASE WHEN grp > 0 THEN 1 ELSE 0 END AS wait
    FROM grouped
), stops AS (
    SELECT run_id, coalesce(min(CASE WHEN wait >= 2 THEN epoch END), max(epoch)) AS stopped
    FROM waits GROUP BY run_id
), best AS (
    SELECT w.run_id, arg_max(w.epoch, w.v) AS best_epoch, max(w.v) AS best_value
    FROM waits w JOIN stops s ON w.run_id = s.run_id
    WHERE w.improved = 1 AND w.epoch <= s.stopped GROUP BY w.run_id
)
SELECT s.run_id, CAST(b.best_epoch AS INTEGER) AS best_epoch, b.best_value,
       CAST(s.stopped AS INTEGER) AS stopped_epoch
FROM stops s LEFT JOIN best b ON s.run_id = b.run_id
