-- The finite validation losses of all known trials.
SELECT DISTINCT study_id, trial_number, epoch, val_loss
FROM epoch_reports JOIN trials USING (trial_id)
WHERE isfinite(val_loss)
