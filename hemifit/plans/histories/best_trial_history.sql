-- All reports of each study's best trial.
WITH reports AS (
    SELECT DISTINCT trial_id, epoch, reported_at,
           if(isfinite(COLUMNS('^(train|val)_.*')), COLUMNS('^(train|val)_.*'), NULL) AS "\0"
    FROM epoch_reports
),
best AS (
    SELECT *
    FROM trials
    WHERE state = 'COMPLETE' AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY value, trial_number) = 1
)
SELECT study_id, epoch, trial_number, COLUMNS('^(train|val)_.*') FROM best JOIN reports USING (trial_id)
