-- Measurements scaled by the training rows' lowest value and range.
WITH cells AS (
    SELECT * FROM samples UNPIVOT (value FOR column_name IN (zen, azi, ufac, f_1)) WHERE isfinite(value)
),
fit AS (
    SELECT column_name, min(value) AS center, max(value) - min(value) AS spread
    FROM cells
    WHERE folder = 'training'
    GROUP BY ALL
),
scaled AS (
    SELECT row_id, column_name, (value - center) / if(spread = 0, 1, spread) AS value
    FROM cells JOIN fit USING (column_name)
)
SELECT row_id, folder,
       max(value) FILTER (column_name = 'zen') AS zen,
       max(value) FILTER (column_name = 'azi') AS azi,
       max(value) FILTER (column_name = 'ufac') AS ufac,
       max(value) FILTER (column_name = 'f_1') AS f_1
FROM samples LEFT JOIN scaled USING (row_id)
GROUP BY ALL
