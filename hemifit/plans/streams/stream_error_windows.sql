-- Errors per run and UTC hour once all rows have arrived.
WITH errors AS (
    SELECT run_id, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start,
           isfinite(true_value) AND isfinite(predicted_value) AS usable,
           if(usable, true_value::DOUBLE, NULL) AS y, predicted_value::DOUBLE - y AS e
    FROM scored_rows
)
SELECT run_id, hour_start, count(e) AS n, count(*) - count(e) AS n_skipped, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse, 100 * avg(abs(e)) / nullif(avg(abs(y)), 0) AS nmae,
       100 * avg((abs(e) < 0.1)::INT) AS acc
FROM errors
GROUP BY ALL
