-- Statistics of the training rows once all have arrived.
WITH cells AS (
    SELECT column_name, if(isfinite(raw), raw, NULL) AS value
    FROM samples UNPIVOT INCLUDE NULLS (raw FOR column_name IN (zen, azi, ufac, f_1))
    WHERE folder = 'training'
)
SELECT column_name, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_pop(value) AS std_pop, min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
