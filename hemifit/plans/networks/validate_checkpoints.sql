-- Every expected or stored tensor with its status.
WITH shaped AS (
    SELECT *, list_transform(range(nhl), lambda i: CASE width
        WHEN 'upward' THEN least(2048, nhu * pow(2, i))
        WHEN 'downward' THEN greatest(64, floor(nhu / pow(2, i)))
        ELSE nhu END::INT) AS widths
    FROM models
    WHERE width IN ('constant', 'upward', 'downward')
),
layers AS (
    SELECT model_id, unnest(range(nhl + 1))::INT AS layer,
           unnest([n_inputs] || widths) AS inputs, unnest(widths || [1]) AS units
    FROM shaped
),
expected AS (
    SELECT model_id, layer, 'weight' AS kind, units::BIGINT AS n_chunks, inputs AS length FROM layers
    UNION ALL
    SELECT model_id, layer, 'bias', 1, units FROM layers
),
present AS (
    SELECT model_id, layer, kind, sum(len(cells))::BIGINT AS n_cells, list(chunk ORDER BY chunk) AS chunks,
           list(DISTINCT len(cells)) AS lengths, sum(len(list_filter(cells, lambda v: isfinite(v)))) AS n_finite
    FROM model_weights
    GROUP BY ALL
),
tensors AS (
    SELECT model_id, layer, kind, coalesce(present.n_cells, 0) AS n_cells, n_chunks * length AS expected_cells,
           CASE WHEN chunks IS NULL THEN 'missing'
                WHEN n_chunks IS NULL THEN 'unexpected'
                WHEN chunks <> range(n_chunks) OR lengths <> [length] THEN 'bad_shape'
                WHEN n_finite < present.n_cells THEN 'non_finite'
                ELSE 'ok' END AS status
    FROM expected FULL JOIN present USING (model_id, layer, kind)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY model_id) AS loadable FROM tensors
