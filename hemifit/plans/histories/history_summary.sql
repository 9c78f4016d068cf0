-- The best validation epoch of every trial and metric.
WITH reports AS (
    SELECT DISTINCT trial_id, epoch, reported_at,
           if(isfinite(COLUMNS('^(train|val)_.*')), COLUMNS('^(train|val)_.*'), NULL) AS "\0"
    FROM epoch_reports
),
series AS (
    SELECT trial_id, epoch, unnest(['loss', 'acc', 'smape', 'nmae', 'mse', 'r2']) AS metric,
           unnest([val_loss, val_acc, val_smape, val_nmae, val_mse, val_r2]) AS value,
           unnest([train_loss, train_acc, train_smape, train_nmae, train_mse, train_r2]) AS train_value
    FROM reports
)
SELECT trial_id, metric, value AS best_value, epoch AS best_epoch, train_value,
       if(metric IN ('smape', 'nmae', 'mse'), value BETWEEN 0 AND 3, NULL) AS in_band
FROM series
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trial_id, metric ORDER BY if(metric IN ('acc', 'r2'), -value, value), epoch) = 1
