-- The length, lowest point and end of every trial's loss curve.
WITH reports AS (
    SELECT DISTINCT trial_id, epoch, reported_at,
           if(isfinite(COLUMNS('^(train|val)_.*')), COLUMNS('^(train|val)_.*'), NULL) AS "\0"
    FROM epoch_reports
),
curves AS (
    SELECT t.trial_id, study_id, trial_number, count(epoch) AS n_epochs, min(val_loss) AS min_loss,
           first(epoch ORDER BY val_loss, epoch) AS best_epoch, last(val_loss ORDER BY epoch) AS last_loss
    FROM trials t LEFT JOIN reports r ON r.trial_id = t.trial_id AND val_loss IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (trial_number),
       n_epochs > 0 AND row_number() OVER (PARTITION BY study_id ORDER BY min_loss NULLS LAST, trial_number) = 1
           AS is_study_best
FROM curves
