-- Errors in original units by run and factor level.
WITH parsed AS (SELECT *, try_cast(trim(y_pred_original) AS DOUBLE) AS p FROM scored_rows)
SELECT run_id, ufac, count(*) AS n, avg(f_1 - p) AS bias, avg(abs(f_1 - p)) AS mae,
       sqrt(avg(pow(f_1 - p, 2))) AS rmse, 100 * avg(abs(f_1 - p)) / nullif(avg(abs(f_1)), 0) AS nmae
FROM parsed
WHERE isfinite(ufac) AND isfinite(f_1) AND isfinite(p)
GROUP BY ALL
