-- Every started trial on its study's time axis.
SELECT trial_id, study_id, trial_number, state, start_ts, end_ts,
       (epoch_us(start_ts) - epoch_us(min(start_ts) OVER (PARTITION BY study_id))) / 60e6 AS offset_minutes,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 AS duration_minutes
FROM trials
WHERE start_ts IS NOT NULL
