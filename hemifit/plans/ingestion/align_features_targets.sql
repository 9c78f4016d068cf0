-- Each matrix beside the target, over the positions that either has.
WITH positions AS (
    SELECT feature_set, row_id FROM feature_rows
    UNION
    SELECT unnest((SELECT list(DISTINCT feature_set) FROM feature_rows)), row_id FROM target_rows
)
SELECT p.feature_set, p.row_id,
       CASE WHEN f.row_id IS NULL THEN 'target_only' WHEN t.row_id IS NULL THEN 'features_only' ELSE 'both' END AS side,
       list_transform(features, lambda v: if(isfinite(v), v, NULL)) AS features,
       if(isfinite(f_1), f_1, NULL) AS f_1
FROM positions p
LEFT JOIN feature_rows f ON f.feature_set = p.feature_set AND f.row_id = p.row_id
LEFT JOIN target_rows t ON t.row_id = p.row_id
