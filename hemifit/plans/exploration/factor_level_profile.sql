-- The target's range and quartiles at each factor level.
WITH cells AS (SELECT ufac, if(isfinite(f_1), f_1, NULL) AS value FROM samples WHERE isfinite(ufac))
SELECT ufac, count(*) AS n_rows, count(value) AS n,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells
GROUP BY ALL
