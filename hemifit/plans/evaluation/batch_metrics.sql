-- Losses and errors of consecutive batches of 64.
WITH pairs AS (
    SELECT run_id, row_no, true_value::DOUBLE AS y, predicted_value::DOUBLE AS p, y - p AS e
    FROM scored_rows
    WHERE isfinite(true_value) AND isfinite(predicted_value)
),
batched AS (SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY row_no) - 1) // 64 AS batch FROM pairs)
SELECT run_id, batch, count(*) AS n, count(*) FILTER (abs(e) < 0.1) AS hits,
       avg(if(abs(e) < 1, e * e / 2, abs(e) - 0.5)) AS smooth_l1, avg(abs(e)) AS mae, avg(e * e) AS mse,
       if(bool_or(p = 0 AND y = 0), NULL, 100 * avg(2 * abs(e) / nullif(abs(p) + abs(y), 0))) AS smape,
       100 * avg(abs(e)) / nullif(avg(abs(y)), 0) AS nmae
FROM batched
GROUP BY ALL
