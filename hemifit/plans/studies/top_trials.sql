-- The ten lowest losses for each feature set and normalization.
SELECT feature_set, normalization,
       row_number() OVER (
           PARTITION BY feature_set, normalization ORDER BY if(isfinite(value), value, NULL) NULLS LAST, trial_id
       )::INT AS place,
       trial_id, study_name, trial_number, if(isfinite(value), value, NULL) AS val_loss
FROM trials JOIN studies USING (study_id)
WHERE state IN ('COMPLETE', 'PRUNED')
QUALIFY place <= 10
