-- Sorted codes of widths and batch sizes within each study.
WITH chosen AS (SELECT trial_id, study_id, params.width, params.bs FROM trials WHERE state IN ('COMPLETE', 'PRUNED'))
SELECT trial_id, study_id, width,
       if(width IS NULL, -1, dense_rank() OVER (PARTITION BY study_id ORDER BY width) - 1)::INT AS width_code, bs,
       if(bs IS NULL, -1, dense_rank() OVER (PARTITION BY study_id ORDER BY bs) - 1)::INT AS bs_code
FROM chosen
