-- Every param of every complete trial with its place on the study's axis.
WITH numbers AS (
    SELECT trial_id, study_id, state, value, unnest(['lr', 'bs', 'wd', 'nhl', 'nhu', 'dropout']) AS param,
           unnest([params.lr, params.bs, params.wd, params.nhl, params.nhu, params.dropout]) AS number
    FROM trials
),
placed AS (
    SELECT *, if(param IN ('lr', 'wd'), ln(if(number > 0, number, NULL)), number) AS mapped
    FROM numbers
    WHERE state = 'COMPLETE' AND isfinite(value) AND isfinite(number)
)
SELECT trial_id, param, study_id, number AS num_value, NULL AS text_value,
       (mapped - min(mapped) OVER axis) / nullif(max(mapped) OVER axis - min(mapped) OVER axis, 0) AS axis_pos,
       value AS objective
FROM placed
WINDOW axis AS (PARTITION BY study_id, param)
UNION ALL
SELECT trial_id, 'width', study_id, NULL, params.width, NULL, value
FROM trials
WHERE state = 'COMPLETE' AND isfinite(value) AND params.width IS NOT NULL
