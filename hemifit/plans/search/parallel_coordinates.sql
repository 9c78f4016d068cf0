-- Seven axes per trial, rescaled onto the codes of the width.
WITH coded AS (
    SELECT trial_id, study_id, params,
           dense_rank() OVER (PARTITION BY study_id ORDER BY params.width) - 1 AS st,
           dense_rank() OVER (PARTITION BY study_id ORDER BY params.bs) - 1 AS bs
    FROM trials
    WHERE state IN ('COMPLETE', 'PRUNED') AND isfinite(params.lr) AND isfinite(params.wd) AND isfinite(params.dropout)
      AND params.bs IS NOT NULL AND params.nhl IS NOT NULL AND params.nhu IS NOT NULL AND params.width IS NOT NULL
),
tops AS (SELECT study_id, max(st) AS top_st, max(bs) AS top_bs FROM coded GROUP BY ALL),
axes AS (
    SELECT trial_id, study_id, top_st, unnest(range(7))::INT AS axis_no,
           unnest(['st', 'nhu', 'nhl', 'lr', 'bs', 'wd', 'do']) AS axis,
           unnest([st, params.nhu, params.nhl, params.lr, bs, params.wd, params.dropout]) AS raw,
           unnest([0, 32, 1, 1e-5, 0, 1e-6, 0]) AS lo, unnest([top_st, 1024, 10, 1e-3, top_bs, 1e-3, 0.5]) AS hi
    FROM coded JOIN tops USING (study_id)
),
scores AS (
    SELECT trial_id, min(val_nmae) FILTER (isfinite(val_nmae)) AS nmae, max(val_r2) FILTER (isfinite(val_r2)) AS r2
    FROM epoch_reports
    GROUP BY ALL
)
SELECT trial_id, axis_no, study_id, axis, raw, if(axis = 'st', raw, (raw - lo) / nullif(hi - lo, 0) * top_st) AS z,
       (nmae - 1) / 9 AS color_pos
FROM axes LEFT JOIN scores USING (trial_id)
