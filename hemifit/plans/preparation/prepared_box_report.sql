-- Box plots of feature set X4 by split, raw and standardized.
WITH usable AS (
    SELECT row_id, features[1] AS x, features[2] AS y, features[3] AS z, features[4] AS ufac, f_1,
           row_number() OVER (ORDER BY md5(row_id || '|42')) - 1 AS pos, count(*) OVER () AS n
    FROM feature_rows JOIN target_rows USING (row_id)
    WHERE feature_set = 'X4' AND len(features) = 4 AND isfinite(f_1)
      AND len(list_filter(features, lambda v: isfinite(v))) = 4
),
cells AS (
    SELECT row_id, column_name, value,
           CASE WHEN pos < n * 7 // 10 THEN 'train'
                WHEN pos < n * 7 // 10 + (n - n * 7 // 10) // 3 THEN 'val' ELSE 'test' END AS split
    FROM usable UNPIVOT (value FOR column_name IN (x, y, z, ufac, f_1))
),
fit AS (
    SELECT column_name, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM cells
    WHERE split = 'train'
    GROUP BY ALL
),
quartiles AS (
    SELECT split, column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells JOIN quartiles USING (split, column_name)
),
boxes AS (
    SELECT split, column_name, n, q1, median, q3,
           min(value) FILTER (value >= low) AS whisker_low, max(value) FILTER (value <= high) AS whisker_high,
           count(*) FILTER (value NOT BETWEEN low AND high) AS n_outliers
    FROM fenced
    GROUP BY ALL
)
SELECT split, column_name, 'raw' AS form, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM boxes
UNION ALL
SELECT split, column_name, 'scaled', n, (q1 - center) / spread, (median - center) / spread, (q3 - center) / spread,
       (whisker_low - center) / spread, (whisker_high - center) / spread, n_outliers
FROM boxes LEFT JOIN fit USING (column_name)
