-- Kernel densities of the standardized features of set X4, summed value by value.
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
scaled AS (
    SELECT row_id, split, column_name, (value - center) / spread AS value FROM cells JOIN fit USING (column_name)
),
steps AS (
    SELECT split, column_name, count(*) AS n, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS point
    FROM scaled
    GROUP BY split, column_name
    HAVING min(value) < max(value)
),
grid AS (SELECT *, low + (high - low) * point / 199 AS grid_value FROM steps)
SELECT split, column_name AS feature, point, grid_value,
       avg(exp(-pow((grid_value - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN scaled USING (split, column_name)
WHERE column_name <> 'f_1'
GROUP BY ALL
