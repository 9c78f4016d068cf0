-- Each run's errors over its finite pairs, in scaled and in original units.
WITH pairs AS (
    SELECT run_id, 'scaled' AS units, true_value::DOUBLE AS y, predicted_value::DOUBLE AS p FROM scored_rows
    UNION ALL
    SELECT run_id, 'original', f_1, try_cast(trim(y_pred_original) AS DOUBLE) FROM scored_rows
),
errors AS (
    SELECT run_id, units, count(*) AS used, avg(e * e) AS mse, avg(abs(e)) AS mae, min(y) AS y_min, max(y) AS y_max,
           if(bool_or(y = 0 AND p <> 0), 'inf'::DOUBLE, 100 * avg(abs(e) / nullif(abs(y), 0))) AS mape,
           CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN (max(abs(e)) = 0)::DOUBLE
                ELSE 1 - avg(e * e) / var_pop(y) END AS r2
    FROM (SELECT *, y - p AS e FROM pairs WHERE isfinite(y) AND isfinite(p))
    GROUP BY ALL
),
runs AS (SELECT run_id, units, count(*) AS total FROM pairs GROUP BY ALL)
SELECT run_id, units, coalesce(used, 0) AS n, total - n AS n_skipped,
       mse, sqrt(mse) AS rmse, mae, mape, r2, y_min, y_max
FROM runs LEFT JOIN errors USING (run_id, units)
