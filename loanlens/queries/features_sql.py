"""DuckDB SQL equivalents of the feature cleaning, encoding and screening queries."""

from __future__ import annotations

from loanlens.queries.marts_sql import APPLICATIONS, MATRIX_FEATURES, WIDE_MATRIX

CATEGORICAL = [
    name
    for name, data_type in MATRIX_FEATURES.items()
    if data_type in ("string", "boolean")
]
NUMERIC = [name for name in MATRIX_FEATURES if name not in CATEGORICAL]
_FLOAT32_MAX = "3.4028234663852886e38"


def cleaned_number(name: str) -> str:
    """Build SQL that clamps and casts a numeric feature to float32; invalid values become null."""
    is_valid = (
        "days_employed != 365243"
        if name == "days_employed"
        else f"isfinite({name}::DOUBLE)"
    )
    clamped = f"greatest(least({name}::DOUBLE, {_FLOAT32_MAX}), -{_FLOAT32_MAX})"
    return f"(CASE WHEN {is_valid} THEN {clamped} END)::FLOAT"


def _level_sql(name: str) -> str:
    if MATRIX_FEATURES[name] == "boolean":
        name = f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
    return f"coalesce({name}, '__MISSING__')"


_LEVEL_LIST = f"[{', '.join(map(_level_sql, CATEGORICAL))}]"

CLEAN_FEATURES = f"""
SELECT sk_id_curr, target, dataset_split,
       [{", ".join(map(cleaned_number, NUMERIC))}] AS numeric_values,
       {_LEVEL_LIST} AS categorical_values
FROM ({WIDE_MATRIX})"""

UNPIVOTED_NUMERIC_FEATURES = f"""
SELECT sk_id_curr, target, dataset_split,
       unnest({NUMERIC}) AS feature, unnest(numeric_values)::DOUBLE AS value
FROM ({CLEAN_FEATURES})"""

_PREPARATION_CTES = f"""
WITH numbers AS MATERIALIZED ({UNPIVOTED_NUMERIC_FEATURES}),
gaps AS (
    SELECT feature, count(*) - count(value) AS missing_count,
           coalesce(median(value), 0) AS fill_value
    FROM numbers WHERE dataset_split = 'train' GROUP BY feature),
prepared AS (
    SELECT sk_id_curr, dataset_split, feature, missing_count, fill_value,
           coalesce(value, fill_value) AS x
    FROM numbers JOIN gaps USING (feature)
    UNION ALL
    SELECT sk_id_curr, dataset_split, 'missingindicator_' || feature, missing_count, NULL,
           (value IS NULL)::INT
    FROM numbers JOIN gaps USING (feature) WHERE missing_count > 0),
learned AS (
    SELECT feature, missing_count, fill_value,
           CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean_value,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale_value
    FROM prepared WHERE dataset_split = 'train' GROUP BY feature, missing_count, fill_value)"""

NUMERIC_PREPARATION_FIT = f"{_PREPARATION_CTES} SELECT * FROM learned"

SCALED_NUMERIC_FEATURES = f"""{_PREPARATION_CTES}
SELECT sk_id_curr, feature, (x - mean_value) / scale_value AS scaled_value
FROM prepared JOIN learned USING (feature) WHERE dataset_split = 'test'"""

FEATURE_AUC_SCREEN = f"""
WITH ranked AS (
    SELECT feature, value, target,
           rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
           + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM ({UNPIVOTED_NUMERIC_FEATURES}) WHERE dataset_split = 'train' AND target IN (0, 1)),
summed AS (
    SELECT feature, count(value) AS value_count, count(value) FILTER (target = 1) AS bad_count,
           sum(mid_rank) FILTER (target = 1 AND value IS NOT NULL) AS rank_sum
    FROM ranked GROUP BY feature)
SELECT feature, value_count, bad_count,
       (rank_sum - bad_count * (bad_count + 1) / 2)
       / nullif(bad_count * (value_count - bad_count), 0) AS roc_auc,
       greatest(roc_auc, 1 - roc_auc) AS directed_auc
FROM summed"""

FEATURE_CORRELATIONS = f"""
WITH numbers AS MATERIALIZED (FROM ({UNPIVOTED_NUMERIC_FEATURES}) WHERE dataset_split = 'train')
SELECT a.feature AS first_feature, b.feature AS second_feature,
       count(a.value + b.value) AS pair_count,
       CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
             AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
            THEN corr(a.value, b.value) END AS correlation
FROM numbers a JOIN numbers b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
GROUP BY a.feature, b.feature"""

_LEVEL_CTES = f"""
WITH levels AS (
    SELECT sk_id_curr, target, dataset_split, unnest(range({len(CATEGORICAL)})) AS place,
           unnest({CATEGORICAL}) AS feature, unnest({_LEVEL_LIST}) AS level
    FROM ({APPLICATIONS})),
vocabulary AS (
    SELECT place, level,
           (row_number() OVER (PARTITION BY place ORDER BY level) - 1)::INT AS code,
           (row_number() OVER (ORDER BY place, level) - 1)::INT AS slot
    FROM levels WHERE dataset_split = 'train' GROUP BY place, level)"""

ONE_HOT_ENCODING = f"""{_LEVEL_CTES}
SELECT sk_id_curr, dataset_split,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots,
       (SELECT count(*) FROM vocabulary)::INT AS slot_count
FROM levels LEFT JOIN vocabulary USING (place, level) GROUP BY sk_id_curr, dataset_split"""

_ORDINAL_CODE_COLUMNS = [
    f"coalesce(max(code) FILTER (feature = '{name}'), -1) AS {name}"
    for name in CATEGORICAL
]

ORDINAL_ENCODING = f"""{_LEVEL_CTES}
SELECT sk_id_curr, dataset_split, {", ".join(_ORDINAL_CODE_COLUMNS)}
FROM levels LEFT JOIN vocabulary USING (place, level) GROUP BY sk_id_curr, dataset_split"""

SEGMENT_BAD_RATES = f"""{_LEVEL_CTES}
SELECT feature, level, count(*) AS applicant_count, count(*) FILTER (target = 1) AS bad_count,
       bad_count / applicant_count AS bad_rate,
       applicant_count / (SELECT count(*) FROM application_train) AS population_share,
       bad_rate / (SELECT nullif(avg((target = 1)::INT), 0) FROM application_train) AS bad_rate_lift
FROM levels WHERE dataset_split = 'train' GROUP BY feature, level"""

FEATURE_STABILITY = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_FEATURES}),
numbers AS (
    SELECT dataset_split, unnest({NUMERIC}) AS feature, unnest(numeric_values) AS value
    FROM cleaned),
counted AS (
    SELECT *, count(known) OVER (PARTITION BY feature, value) AS equal,
           count(known) OVER (PARTITION BY feature ORDER BY value) - equal AS below,
           count(known) OVER (PARTITION BY feature) AS everyone
    FROM (SELECT *, if(dataset_split = 'train', value, NULL) AS known FROM numbers)),
placed AS (
    SELECT dataset_split, feature,
           if(value IS NULL, -1, least((10 * below + 5 * equal) // greatest(everyone, 1), 9))::TEXT
               AS bin
    FROM counted
    UNION ALL
    SELECT dataset_split, unnest({CATEGORICAL}), unnest(categorical_values) FROM cleaned),
bins AS (
    SELECT feature, count(*) FILTER (dataset_split = 'train') AS train,
           count(*) FILTER (dataset_split = 'test') AS test,
           greatest(train / sum(train) OVER (PARTITION BY feature), 1e-4) AS v,
           greatest(test / sum(test) OVER (PARTITION BY feature), 1e-4) AS u
    FROM placed GROUP BY feature, bin)
SELECT feature, count(*) AS bin_count, sum(if(train = 0, test, 0))::BIGINT AS unseen_count,
       if(sum(train) * sum(test) > 0, sum((u - v) * ln(u / v)), NULL) AS stability_index
FROM bins GROUP BY feature"""
