-- The contests at epochs 25, 50 and 100.
WITH losses AS (
    SELECT DISTINCT trial_id, study_id, trial_number, epoch, val_loss
    FROM epoch_reports JOIN trials USING (trial_id)
    WHERE isfinite(val_loss)
),
rung_25 AS (
    SELECT trial_id, epoch AS rung_epoch, study_id, val_loss,
           row_number() OVER (PARTITION BY study_id ORDER BY val_loss, trial_number) AS place,
           count(*) OVER (PARTITION BY study_id) AS n_competing, place <= greatest(1, n_competing // 2) AS survives
    FROM losses
    WHERE epoch = 25
),
rung_50 AS (
    SELECT trial_id, epoch AS rung_epoch, study_id, val_loss,
           row_number() OVER (PARTITION BY study_id ORDER BY val_loss, trial_number) AS place,
           count(*) OVER (PARTITION BY study_id) AS n_competing, place <= greatest(1, n_competing // 2) AS survives
    FROM losses
    WHERE epoch = 50 AND trial_id IN (SELECT trial_id FROM rung_25 WHERE survives)
),
rung_100 AS (
    SELECT trial_id, epoch AS rung_epoch, study_id, val_loss,
           row_number() OVER (PARTITION BY study_id ORDER BY val_loss, trial_number) AS place,
           count(*) OVER (PARTITION BY study_id) AS n_competing, place <= greatest(1, n_competing // 2) AS survives
    FROM losses
    WHERE epoch = 100 AND trial_id IN (SELECT trial_id FROM rung_50 WHERE survives)
)
SELECT * FROM rung_25 UNION ALL SELECT * FROM rung_50 UNION ALL SELECT * FROM rung_100
