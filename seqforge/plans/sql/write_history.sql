-- One row per run and epoch with the last logged value of each metric.
WITH latest AS (
    SELECT run_id, epoch, metric, arg_max(value, logged_at) AS value
    FROM train_history
    WHERE metric IN ('loss', 'recall_at_10', 'masked_map_at_10', 'val_loss', 'val_recall_at_10', 'val_masked_map_at_10')
    GROUP BY run_id, epoch, metric
)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch,
       first(value) FILTER (WHERE metric = 'loss') AS loss,
       first(value) FILTER (WHERE metric = 'recall_at_10') AS recall_at_10,
       first(value) FILTER (WHERE metric = 'masked_map_at_10') AS masked_map_at_10,
       first(value) FILTER (WHERE metric = 'val_loss') AS val_loss,
       first(value) FILTER (WHERE metric = 'val_recall_at_10') AS val_recall_at_10,
       first(value) FILTER (WHERE metric = 'val_masked_map_at_10') AS val_masked_map_at_10
FROM latest GROUP BY run_id, epoch
