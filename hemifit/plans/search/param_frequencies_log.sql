-- Learning rates and weight decays in 19 logarithmic bins.
WITH numbers AS (
    SELECT trial_id, study_id, state, value, unnest(['lr', 'bs', 'wd', 'nhl', 'nhu', 'dropout']) AS param,
           unnest([params.lr, params.bs, params.wd, params.nhl, params.nhu, params.dropout]) AS number
    FROM trials
),
positive AS (SELECT * FROM numbers WHERE param IN ('lr', 'wd') AND isfinite(number) AND number > 0),
bins AS (
    SELECT study_id, param, min(number) AS lo, max(number) AS hi,
           unnest(range(if(min(number) = max(number), 1, 19)))::INT AS bin
    FROM positive
    GROUP BY study_id, param
)
SELECT study_id, param, bin, lo * pow(hi / lo, bin / 19) AS low, lo * pow(hi / lo, (bin + 1) / 19) AS high,
       printf('%.1e', low) AS label,
       count(*) FILTER (lo = hi OR least(18, floor(19 * ln(number / lo) / nullif(ln(hi / lo), 0))) = bin) AS n
FROM bins JOIN positive USING (study_id, param)
GROUP BY study_id, param, bin, lo, hi
