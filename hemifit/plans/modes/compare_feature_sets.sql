-- The ten best exported trials of each study, sized within their pool.
WITH files AS (
    SELECT content, regexp_extract(
        path, '^tuning_results/([^/]+)/([^/]+?)Model_([^/]+)_([0-9]+)/study_results\.csv$',
        ['folder', 'feature_set', 'normalization', 'iteration']) AS study
    FROM result_files
),
split_files AS (
    SELECT study.feature_set, study.normalization, study.iteration::INT AS iteration,
           string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM files
    WHERE study.folder <> '' AND study.folder = study.feature_set
),
lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split_files
),
parsed AS (
    SELECT *, list_transform(string_split(line, ','), lambda f: nullif(try_cast(f AS DOUBLE), 'nan')) AS number
    FROM lines
),
results AS (
    SELECT *, list_transform(number, lambda v: if(v = floor(v), try_cast(v AS BIGINT), NULL)) AS whole
    FROM parsed
    WHERE len(number) = 14
),
distinct_lines AS (
    SELECT feature_set, normalization, iteration, line, whole[3] AS trial_number, whole[4] AS n_params,
           number[11] AS nmae, number[13] AS val_loss, number[14] AS duration, min(line_no) AS line_no
    FROM results
    WHERE whole[3] IS NOT NULL
    GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (
        PARTITION BY feature_set, normalization, iteration ORDER BY val_loss NULLS LAST, trial_number, line_no
    )::INT AS place
    FROM distinct_lines
    QUALIFY place <= 10
),
pooled AS (
    SELECT *, min(n_params) OVER pool AS low, max(n_params) OVER pool AS high, min(nmae) OVER pool AS best_nmae
    FROM best
    WINDOW pool AS (PARTITION BY normalization, iteration)
)
SELECT normalization, iteration, feature_set, place, trial_number, duration, nmae, n_params,
       CASE WHEN n_params IS NULL THEN NULL WHEN low = high THEN 125
            ELSE 50 + 150 * (n_params - low) / (high - low) END AS marker_size,
       best_nmae
FROM pooled
