-- Feature matrices standardized position by position on each set's train rows.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY feature_set ORDER BY md5(row_id || '|42'))
              <= count(*) OVER (PARTITION BY feature_set) * 7 // 10 AS is_train
    FROM feature_rows
),
cells AS (
    SELECT feature_set, row_id, is_train, generate_subscripts(features, 1) AS pos, unnest(features) AS value
    FROM marked
),
fit AS (
    SELECT feature_set, pos, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM cells
    WHERE is_train AND isfinite(value)
    GROUP BY ALL
),
lists AS (
    SELECT feature_set, row_id, list(if(isfinite(value), (value - center) / spread, NULL) ORDER BY pos) AS scaled
    FROM cells LEFT JOIN fit USING (feature_set, pos)
    GROUP BY ALL
)
SELECT feature_set, row_id, is_train, coalesce(scaled, []) AS scaled
FROM marked LEFT JOIN lists USING (feature_set, row_id)
