"""The Gaussian naive Bayes purchase model in DuckDB SQL."""

ADS_GAUSSIAN_BAYES = """
WITH cells AS (
    SELECT user_id, purchased, unnest(['male', 'age', 'salary']) AS feature,
           unnest([coalesce(gender = 'Male', false)::INT, age, estimated_salary])::DOUBLE AS raw
    FROM ad_users WHERE age IS NOT NULL AND estimated_salary IS NOT NULL),
scales AS (
    SELECT feature, avg(raw) AS centre, coalesce(nullif(stddev_pop(raw), 0), 1) AS unit
    FROM cells WHERE purchased IN (0, 1) GROUP BY ALL),
scaled AS (SELECT *, if(feature = 'male', raw, (raw - centre) / unit) AS x FROM cells JOIN scales USING (feature)),
labelled AS (SELECT * FROM scaled WHERE purchased IN (0, 1)),
normals AS (
    SELECT purchased AS outcome, feature, count(*) AS users, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM labelled GROUP BY feature)) AS var
    FROM labelled GROUP BY purchased, feature),
weights AS (
    SELECT user_id, outcome, ln(users) - sum((x - mean) ** 2 / var + ln(2 * pi() * var)) / 2 AS log_weight
    FROM scaled JOIN normals USING (feature) GROUP BY user_id, outcome, users),
relative AS (SELECT *, exp(log_weight - max(log_weight) OVER (PARTITION BY user_id)) AS weight FROM weights)
SELECT user_id, sum(weight * outcome) / sum(weight) AS probability, (probability > 0.5)::INT AS predicted
FROM relative GROUP BY user_id
"""
