-- The labelled rows at factor 100 as points.
WITH directed AS (
    SELECT feature_set, row_id, f_1 AS r,
           if(feature_set = 'X3', [sin(f[1]) * cos(f[2]), sin(f[1]) * sin(f[2]), cos(f[1])], f) AS direction
    FROM (SELECT *, features AS f FROM feature_rows) JOIN target_rows USING (row_id)
    WHERE len(f) = CASE feature_set WHEN 'X3' THEN 3 WHEN 'X4' THEN 4 END
      AND len(list_filter(f, lambda v: isfinite(v))) = len(f) AND f[-1] = 100 AND isfinite(f_1)
)
SELECT feature_set, row_id, r, r * direction[1] AS px, r * direction[2] AS py, r * direction[3] AS pz FROM directed
