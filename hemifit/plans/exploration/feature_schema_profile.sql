-- Names and statistics of every position of every feature matrix.
WITH positions AS (
    SELECT feature_set, max(len(features)) AS width, unnest(range(max(len(features))))::INT AS pos
    FROM feature_rows
    GROUP BY feature_set
),
cells AS (
    SELECT feature_set, pos, if(isfinite(features[pos + 1]), features[pos + 1], NULL) AS value,
           CASE WHEN width = 3 OR contains(feature_set, 'X3') THEN ['zen', 'azi', 'ufac']
                WHEN width = 4 OR contains(feature_set, 'X4') THEN ['x', 'y', 'z', 'ufac'] END AS layout
    FROM positions JOIN feature_rows USING (feature_set)
)
SELECT feature_set, pos, coalesce(layout[pos + 1], 'sph_' || pos) AS column_name,
       count(*) AS n_rows, count(*) - count(value) AS n_missing,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
