-- The layer widths and size of every trial's network.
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
shapes AS (SELECT trial_id, widths, sum((inputs + 1) * units)::BIGINT AS n_params FROM layers GROUP BY ALL)
SELECT trial_id, widths, n_params FROM trials JOIN studies USING (study_id) LEFT JOIN shapes USING (trial_id)
