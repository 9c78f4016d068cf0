-- The measured and the predicted radius of every scored row as points.
WITH radii AS (
    SELECT *, unnest([1, 2]) AS series, unnest([f_1, try_cast(trim(y_pred_original) AS DOUBLE)]) AS r
    FROM scored_rows
    WHERE isfinite(zen) AND isfinite(azi)
)
SELECT run_id, row_no, series, r, r * sin(zen) * cos(azi) AS x, r * sin(zen) * sin(azi) AS y, r * cos(zen) AS z
FROM radii
WHERE isfinite(r)
