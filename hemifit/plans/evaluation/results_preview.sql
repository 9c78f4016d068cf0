-- The first ten rows of each run in original units.
WITH parsed AS (SELECT *, try_cast(trim(y_pred_original) AS DOUBLE) AS p FROM scored_rows)
SELECT run_id, row_no, row_number() OVER (PARTITION BY run_id ORDER BY row_no)::INT AS place,
       if(isfinite(f_1), printf('%.6e', f_1), NULL) AS y_test_original, if(isfinite(p), p, NULL) AS prediction
FROM parsed
QUALIFY place <= 10
