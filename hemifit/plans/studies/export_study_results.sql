-- The results table of all complete and pruned trials.
WITH hidden AS (
    SELECT trial_id, n_inputs, list_transform(range(params.nhl), lambda i: CASE params.width
        WHEN 'upward' THEN least(2048, params.nhu * pow(2, i))
        WHEN 'downward' THEN greatest(64, floor(params.nhu / pow(2, i)))
        ELSE params.nhu END::INT) AS widths
    FROM trials JOIN studies USING (study_id)
    WHERE params.width IN ('constant', 'upward', 'downward') AND params.nhl >= 1 AND params.nhu >= 1
),
layers AS (
    SELECT trial_id, widths, unnest([n_inputs] || widths)::BIGINT AS inputs, unnest(widths || [1]) AS units FROM hidden
),
shapes AS (SELECT trial_id, widths, sum((inputs + 1) * units)::BIGINT AS n_params FROM layers GROUP BY ALL),
scores AS (
    SELECT trial_id, min(val_nmae) FILTER (isfinite(val_nmae)) AS nmae, max(val_r2) FILTER (isfinite(val_r2)) AS r2
    FROM epoch_reports
    GROUP BY ALL
)
SELECT study_name, trial_number, params.width AS st, n_params, params.nhu, params.nhl, params.lr, params.bs,
       params.wd, params.dropout, nmae, r2, if(isfinite(value), value, NULL) AS val_loss,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 AS duration
FROM trials JOIN studies USING (study_id) LEFT JOIN shapes USING (trial_id) LEFT JOIN scores USING (trial_id)
WHERE state IN ('COMPLETE', 'PRUNED')
