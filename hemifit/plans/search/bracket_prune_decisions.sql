-- Of every ten trials, four are judged from epoch 25, three from epoch 50 and three never, each among their own.
WITH arrivals AS (
    SELECT DISTINCT trial_id, epoch AS rung_epoch, study_id, trial_number, reported_at, val_loss,
           [0, 0, 0, 0, 1, 1, 1, 2, 2, 2][(trial_number % 10 + 10) % 10 + 1] AS bracket,
           isfinite(val_loss) IS TRUE AND epoch >= 25 * pow(2, bracket) AS competes
    FROM epoch_reports JOIN trials USING (trial_id)
    WHERE epoch IN (25, 50)
),
seen AS (
    SELECT *,
           list(val_loss) OVER (PARTITION BY study_id, rung_epoch, bracket ORDER BY reported_at, trial_number) AS losses
    FROM arrivals
    WHERE competes
)
SELECT trial_id, rung_epoch, study_id, bracket, len(losses) AS n_seen,
       len(list_filter(losses, lambda other: other < val_loss)) AS n_better,
       n_better >= greatest(1, n_seen // 2) AS prune
FROM seen
UNION ALL
SELECT trial_id, rung_epoch, study_id, bracket, NULL, NULL, isfinite(val_loss) IS NOT TRUE
FROM arrivals
WHERE NOT competes
