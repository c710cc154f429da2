"""DuckDB SQL for scoring from an exported table of tree ``nodes``, without any model code."""

from __future__ import annotations

from loanlens.queries.features_sql import CATEGORICAL, CLEAN_FEATURES, NUMERIC

# Traverse each tree from root to leaf, producing one row per applicant and visited node.
_TREE_TRAVERSAL_CTES = f"""
WITH RECURSIVE cleaned AS MATERIALIZED ({CLEAN_FEATURES}),
fields AS MATERIALIZED (
    SELECT sk_id_curr, dataset_split, unnest({NUMERIC}) AS feature,
           unnest(numeric_values)::DOUBLE AS number, NULL::TEXT AS level
    FROM cleaned
    UNION ALL
    SELECT sk_id_curr, dataset_split, unnest({CATEGORICAL}), NULL, unnest(categorical_values)
    FROM cleaned),
visits AS (
    SELECT sk_id_curr, dataset_split, target, tree_number, node_id
    FROM cleaned, nodes WHERE node_id = 1
    UNION ALL
    SELECT sk_id_curr, dataset_split, target, tree_number, 2 * node_id + if(
               coalesce(number <= threshold, level IN left_levels, missing_left), 0, 1)
    FROM visits JOIN nodes USING (tree_number, node_id)
    JOIN fields USING (sk_id_curr, dataset_split, feature))"""

LOG_ODDS_FROM_NODES = f"""{_TREE_TRAVERSAL_CTES}
SELECT sk_id_curr, dataset_split, target, sum(leaf_value) AS log_odds
FROM visits JOIN nodes USING (tree_number, node_id) GROUP BY ALL"""

LABELLED_ROWS_BY_NODE = f"""{_TREE_TRAVERSAL_CTES}
SELECT tree_number, node_id, count(*) AS row_count, count(*) FILTER (target = 1) AS bad_count
FROM visits WHERE dataset_split = 'train' GROUP BY ALL"""
