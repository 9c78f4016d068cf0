-- Loss and duration of each trial against its study's lowest loss.
WITH points AS (
    SELECT study_id, trial_number, if(isfinite(value), value, NULL) AS val_loss,
           (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 AS duration
    FROM trials
    WHERE state IN ('COMPLETE', 'PRUNED')
)
SELECT *, min(val_loss) OVER (PARTITION BY study_id) AS min_val_loss, coalesce(val_loss = min_val_loss, false) AS is_min
FROM points
