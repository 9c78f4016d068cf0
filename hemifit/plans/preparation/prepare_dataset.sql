-- Feature set X4, split and standardized by its train rows.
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
)
SELECT row_id, split,
       (max(value) FILTER (column_name = 'x'))::FLOAT AS x,
       (max(value) FILTER (column_name = 'y'))::FLOAT AS y,
       (max(value) FILTER (column_name = 'z'))::FLOAT AS z,
       (max(value) FILTER (column_name = 'ufac'))::FLOAT AS ufac,
       (max(value) FILTER (column_name = 'f_1'))::FLOAT AS f_1
FROM scaled
GROUP BY ALL
