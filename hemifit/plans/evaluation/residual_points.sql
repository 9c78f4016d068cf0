-- Every residual with its prediction and its run's R2.
WITH pairs AS (
    SELECT run_id, row_no, true_value::DOUBLE AS y, predicted_value::DOUBLE AS p, y - p AS e
    FROM scored_rows
    WHERE isfinite(true_value) AND isfinite(predicted_value)
),
fits AS (
    SELECT run_id,
           CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN (max(abs(e)) = 0)::DOUBLE
                ELSE 1 - avg(e * e) / var_pop(y) END AS r2
    FROM pairs
    GROUP BY ALL
)
SELECT run_id, row_no, p AS predicted, e AS residual, r2 FROM pairs JOIN fits USING (run_id)
