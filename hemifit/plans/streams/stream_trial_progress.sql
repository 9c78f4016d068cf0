-- Where each trial stands once all reports have arrived.
SELECT trial_id, count(DISTINCT epoch) AS n_epochs, max(epoch) AS last_epoch,
       last(if(isfinite(val_loss), val_loss, NULL) ORDER BY epoch) AS last_loss,
       min(val_loss) FILTER (isfinite(val_loss)) AS best_loss,
       first(epoch ORDER BY val_loss, epoch) FILTER (isfinite(val_loss)) AS best_epoch,
       min(epoch) FILTER (isfinite(val_nmae) AND val_nmae <= 3) AS target_epoch,
       coalesce(bool_or(NOT isfinite(val_loss)), false) AS diverged
FROM epoch_reports
GROUP BY trial_id
