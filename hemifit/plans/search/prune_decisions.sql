-- Each rung report compared with all of its study's earlier ones.
WITH arrivals AS (
    SELECT DISTINCT trial_id, epoch AS rung_epoch, study_id, trial_number, reported_at, val_loss
    FROM epoch_reports JOIN trials USING (trial_id)
    WHERE epoch IN (25, 50)
),
seen AS (
    SELECT *, list(val_loss) OVER (PARTITION BY study_id, rung_epoch ORDER BY reported_at, trial_number) AS losses
    FROM arrivals
    WHERE isfinite(val_loss)
)
SELECT trial_id, rung_epoch, study_id, len(losses) AS n_seen,
       len(list_filter(losses, lambda other: other < val_loss)) AS n_better,
       n_better >= greatest(1, n_seen // 2) AS prune
FROM seen
UNION ALL
SELECT trial_id, rung_epoch, study_id, NULL, NULL, true FROM arrivals WHERE isfinite(val_loss) IS NOT TRUE
