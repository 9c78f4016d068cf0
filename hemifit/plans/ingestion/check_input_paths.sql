-- Whether each lot has the matrix of each feature set, and the target.
WITH files AS (
    SELECT split_part(path, '/', 2) AS lot, split_part(path, '/', 3) AS name, modified_at
    FROM array_files
    WHERE regexp_full_match(path, 'data_training/[^/]+/[^/]+\.npy')
),
needed AS (
    SELECT lot, unnest(['X1', 'X2', 'X3', 'X4']) AS feature_set FROM (SELECT DISTINCT lot FROM files)
)
SELECT needed.lot, feature_set,
       CASE WHEN x.lot IS NULL THEN 'no_features' WHEN y.lot IS NULL THEN 'no_target' ELSE 'ready' END AS status,
       if(status = 'ready', greatest(x.modified_at, y.modified_at), NULL) AS ready_at
FROM needed
LEFT JOIN files x ON x.lot = needed.lot AND x.name = feature_set || '.npy'
LEFT JOIN files y ON y.lot = needed.lot AND y.name = 'y.npy'
