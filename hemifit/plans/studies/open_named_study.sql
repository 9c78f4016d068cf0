-- The trials of one study, which the store must not change.
SELECT trial_id, study_name, trial_number, state, if(isfinite(value), value, NULL) AS value, start_ts, end_ts,
       params.lr, params.bs, params.wd, params.nhl, params.nhu, params.width, params.dropout
FROM trials JOIN studies USING (study_id)
WHERE feature_set = 'X4' AND normalization = 'standardScaler' AND iteration = 4
