-- Unweighted means over batches, with accuracy and R2 pooled over rows.
WITH pairs AS (
    SELECT run_id, row_no, true_value::DOUBLE AS y, predicted_value::DOUBLE AS p, y - p AS e
    FROM scored_rows
    WHERE isfinite(true_value) AND isfinite(predicted_value)
),
batched AS (SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY row_no) - 1) // 64 AS batch FROM pairs),
batches AS (
    SELECT run_id, batch, count(*) AS n, count(*) FILTER (abs(e) < 0.1) AS hits,
           avg(if(abs(e) < 1, e * e / 2, abs(e) - 0.5)) AS smooth_l1, avg(abs(e)) AS mae, avg(e * e) AS mse,
           if(bool_or(p = 0 AND y = 0), NULL, 100 * avg(2 * abs(e) / nullif(abs(p) + abs(y), 0))) AS smape,
           100 * avg(abs(e)) / nullif(avg(abs(y)), 0) AS nmae
    FROM batched
    GROUP BY ALL
),
fits AS (
    SELECT run_id,
           CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN (max(abs(e)) = 0)::DOUBLE
                ELSE 1 - avg(e * e) / var_pop(y) END AS r2
    FROM pairs
    GROUP BY ALL
)
SELECT run_id, count(*) AS n_batches, avg(smooth_l1) AS loss, 100 * sum(hits) / sum(n) AS acc,
       if(count(smape) = count(*), avg(smape), NULL) AS smape,
       if(count(nmae) = count(*), avg(nmae), NULL) AS nmae, avg(mse) AS mse, r2
FROM batches JOIN fits USING (run_id)
GROUP BY run_id, r2
