-- Missing values and statistics of every column by folder.
WITH cells AS (
    SELECT folder, column_name, if(isfinite(raw), raw, NULL) AS value
    FROM samples UNPIVOT INCLUDE NULLS (raw FOR column_name IN (zen, azi, ufac, f_1))
)
SELECT folder, column_name, count(value) AS n, count(*) - count(value) AS n_missing,
       avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells
GROUP BY ALL
