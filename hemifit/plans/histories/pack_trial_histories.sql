-- Every trial's reports as lists in epoch order.
WITH reports AS (
    SELECT DISTINCT trial_id, epoch, reported_at,
           if(isfinite(COLUMNS('^(train|val)_.*')), COLUMNS('^(train|val)_.*'), NULL) AS "\0"
    FROM epoch_reports
)
SELECT trial_id, list(epoch ORDER BY epoch) AS epochs, list(COLUMNS('^(train|val)_.*') ORDER BY epoch) AS "\0",
       max(reported_at) AS last_reported_at
FROM reports
GROUP BY trial_id
