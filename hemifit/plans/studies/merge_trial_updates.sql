-- Every trial after its winning message, if any, has been applied.
WITH numbered AS (
    SELECT *, state IN ('COMPLETE', 'PRUNED', 'FAIL') AS finished,
           row_number() OVER (PARTITION BY trial_id ORDER BY updated_at, update_id) AS turn
    FROM trial_updates
),
winners AS (
    SELECT trial_id, study_id, trial_number, state, value, start_ts, end_ts, params
    FROM numbered
    WHERE trial_id NOT IN (SELECT trial_id FROM trials WHERE state IN ('COMPLETE', 'PRUNED', 'FAIL'))
    QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY finished DESC, if(finished, turn, -turn)) = 1
),
merged AS (
    SELECT *, if(trial_id IN (SELECT trial_id FROM trials), 'updated', 'inserted') AS action FROM winners
    UNION ALL
    SELECT *, 'kept' FROM trials WHERE trial_id NOT IN (SELECT trial_id FROM winners)
)
SELECT trial_id, study_id, trial_number, state, if(isfinite(value), value, NULL) AS value, start_ts, end_ts,
       params.lr, params.bs, params.wd, params.nhl, params.nhu, params.width, params.dropout, action
FROM merged
