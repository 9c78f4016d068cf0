-- Targets through each final model's scaler and back, also shifted by the accuracy margin.
WITH scalers AS (
    SELECT list({model_id: model_id, scaler: y_scaler}) AS finals FROM models WHERE stage = 'final'
),
pairs AS (
    SELECT row_id, f_1 AS v, unnest((SELECT finals FROM scalers), recursive := true)
    FROM target_rows
    WHERE isfinite(f_1)
),
mapped AS (
    SELECT *, unnest([0.0, -0.1, 0.1]) AS shift,
           (CASE WHEN lam IS NULL THEN v
                 WHEN v >= 0 THEN if(lam = 0, ln(v + 1), (pow(v + 1, lam) - 1) / lam)
                 ELSE if(lam = 2, -ln(1 - v), -(pow(1 - v, 2 - lam) - 1) / (2 - lam)) END - center) / spread AS scaled
    FROM pairs
),
restored AS (
    SELECT model_id, row_id, scaled, shift, (scaled + shift) * spread + center AS t,
           CASE WHEN lam IS NULL THEN t
                WHEN t >= 0 AND lam = 0 THEN exp(t) - 1
                WHEN t >= 0 AND 1 + lam * t > 0 THEN pow(1 + lam * t, 1 / lam) - 1
                WHEN t < 0 AND lam = 2 THEN 1 - exp(-t)
                WHEN t < 0 AND 1 - (2 - lam) * t > 0 THEN 1 - pow(1 - (2 - lam) * t, 1 / (2 - lam)) END AS original
    FROM mapped
)
SELECT model_id, row_id, scaled, max(original) FILTER (shift = 0) AS restored,
       max(original) FILTER (shift < 0) AS band_low, max(original) FILTER (shift > 0) AS band_high
FROM restored
GROUP BY ALL
