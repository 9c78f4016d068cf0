-- Values strictly outside their folder's fences.
WITH cells AS (
    SELECT * FROM samples UNPIVOT (value FOR column_name IN (zen, azi, ufac, f_1)) WHERE isfinite(value)
),
quartiles AS (
    SELECT folder, column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells JOIN quartiles USING (folder, column_name)
)
SELECT row_id, column_name, folder, value, if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
FROM fenced
WHERE value NOT BETWEEN low AND high
