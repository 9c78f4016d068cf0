-- The well-formed lines of all study result files, typed.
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
)
SELECT feature_set, normalization, iteration, whole[1] AS line_index, nullif(split_part(line, ',', 2), '') AS st,
       whole[3] AS trial_number, whole[4] AS n_params, try_cast(whole[5] AS INT) AS nhu,
       try_cast(whole[6] AS INT) AS nhl, number[7] AS lr, try_cast(whole[8] AS INT) AS bs, number[9] AS wd,
       number[10] AS dropout, number[11] AS nmae, number[12] AS r2, number[13] AS val_loss, number[14] AS duration
FROM results
WHERE whole[3] IS NOT NULL
