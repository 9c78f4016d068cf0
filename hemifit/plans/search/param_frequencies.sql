-- Counts by text, by thousandth, or in 20 bins where a param has many values.
WITH numbers AS (
    SELECT trial_id, study_id, state, value, unnest(['lr', 'bs', 'wd', 'nhl', 'nhu', 'dropout']) AS param,
           unnest([params.lr, params.bs, params.wd, params.nhl, params.nhu, params.dropout]) AS number
    FROM trials
),
thousandths AS (
    SELECT study_id, param, number, round_even(1000 * number, 0)::BIGINT AS k FROM numbers WHERE isfinite(number)
),
ranges AS (
    SELECT study_id, param, min(k) AS k_min, max(k) - min(k) AS span, count(DISTINCT number) > 20 AND span > 0 AS binned
    FROM thousandths
    GROUP BY study_id, param
),
bins AS (SELECT *, unnest(range(20))::INT AS bucket FROM ranges WHERE binned)
SELECT study_id, param, bucket, NULL AS label, (k_min + span * bucket / 20) / 1000 AS low,
       (k_min + span * (bucket + 1) / 20) / 1000 AS high,
       count(*) FILTER (least(19, 20 * (k - k_min) // span) = bucket) AS n
FROM bins JOIN thousandths USING (study_id, param)
GROUP BY study_id, param, bucket, k_min, span
UNION ALL
SELECT study_id, param, (row_number() OVER (PARTITION BY study_id, param ORDER BY k) - 1)::INT, NULL,
       k / 1000, k / 1000, count(*)
FROM thousandths JOIN ranges USING (study_id, param)
WHERE NOT binned
GROUP BY study_id, param, k
UNION ALL
SELECT study_id, 'width', (row_number() OVER (PARTITION BY study_id ORDER BY params.width) - 1)::INT, params.width,
       NULL, NULL, count(*)
FROM trials
WHERE params.width IS NOT NULL
GROUP BY study_id, params.width
