-- Twelve rows for every distinct report.
WITH reports AS (
    SELECT DISTINCT trial_id, epoch, reported_at,
           if(isfinite(COLUMNS('^(train|val)_.*')), COLUMNS('^(train|val)_.*'), NULL) AS "\0"
    FROM epoch_reports
)
SELECT trial_id, epoch, split_part(series, '_', 1) AS split, split_part(series, '_', 2) AS metric, value
FROM reports UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS('^(train|val)_.*')))
