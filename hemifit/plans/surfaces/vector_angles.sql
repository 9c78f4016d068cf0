-- The zenith and azimuth of each finite direction vector.
WITH vectors AS (
    SELECT row_id, features[1] AS x, features[2] AS y, features[3] AS z, features[4] AS ufac
    FROM feature_rows
    WHERE feature_set = 'X4' AND len(features) = 4 AND len(list_filter(features, lambda v: isfinite(v))) = 4
)
SELECT row_id, atan2(sqrt(x * x + y * y), z) AS zen, (atan2(y, x) + 2 * pi()) % (2 * pi()) AS azi, ufac
FROM vectors
