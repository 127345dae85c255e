"""DuckDB reference SQL for the queries in ``features``."""

from tallyfit.plans.loading_sql import (
    VALIDATED_LABELLED_LINES,
    VALIDATED_UNLABELLED_LINES,
    LABELLED_PAGES,
    NEW_PAGES,
)

_VECTOR_EXPR = "[(name = category)::DOUBLE FOR name IN names] || numerics"
_SCALED_EXPR = "list_transform(features, lambda x, i: CASE WHEN stds[i] = 0 THEN 0 ELSE (x - means[i]) / stds[i] END)"

# CTEs that transform raw page lines into standardized feature vectors.
PAGE_CTES = f"""
    labelled AS MATERIALIZED ({LABELLED_PAGES}),
    unlabelled AS ({NEW_PAGES}),
    dictionary AS (SELECT coalesce(list(DISTINCT category ORDER BY category), []) AS names FROM labelled),
    vectors AS (SELECT line_id, label, {_VECTOR_EXPR} AS features FROM labelled, dictionary),
    new_vectors AS (
        SELECT line_id, url, list_contains(names, category) AS known_category, {_VECTOR_EXPR} AS features
        FROM unlabelled, dictionary
    ),
    slot_stats AS (
        SELECT slot::INTEGER AS slot, count(*) AS n_pages, avg(x) AS mean,
               CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS std
        FROM (SELECT generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS x FROM vectors)
        GROUP BY slot
    ),
    scaler AS (SELECT list(mean ORDER BY slot) AS means, list(std ORDER BY slot) AS stds FROM slot_stats),
    scaled AS (SELECT line_id, label, {_SCALED_EXPR} AS features FROM vectors, scaler),
    new_scaled AS (SELECT line_id, url, {_SCALED_EXPR} AS features FROM new_vectors, scaler)
"""

CATEGORY_INDEX = f"""
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS slot, count(*) AS n_pages
    FROM ({LABELLED_PAGES}) GROUP BY category
"""

UNSEEN_CATEGORIES = f"""
    SELECT category, count(*) AS n_pages, min(line_id) AS first_line_id
    FROM ({NEW_PAGES}) ANTI JOIN ({LABELLED_PAGES}) USING (category) GROUP BY category
"""

PAGE_VECTORS = f"WITH {PAGE_CTES} SELECT * FROM vectors"
NEW_PAGE_VECTORS = f"WITH {PAGE_CTES} SELECT * FROM new_vectors"
SLOT_STATS = f"WITH {PAGE_CTES} SELECT * FROM slot_stats"
SCALED_PAGE_VECTORS = f"WITH {PAGE_CTES} SELECT * FROM scaled"
SCALED_NEW_PAGE_VECTORS = f"WITH {PAGE_CTES} SELECT * FROM new_scaled"

MISSING_VALUE_PROFILE = f"""
    WITH texts AS (
        SELECT 'labelled' AS source, f[5:26] AS texts FROM {VALIDATED_LABELLED_LINES} WHERE status = 'record'
        UNION ALL
        SELECT 'unlabelled', f[5:26] FROM {VALIDATED_UNLABELLED_LINES} WHERE status = 'record'
    ),
    cells AS (
        SELECT source, generate_subscripts(texts, 1) - 1 AS feature, try_cast(unnest(texts) AS DOUBLE) AS x FROM texts
    )
    SELECT source, feature::INTEGER AS feature, count(*) AS n_pages, count(*) - count(x) AS n_missing,
           avg(x) AS mean_present, avg(coalesce(x, 0)) AS mean_filled
    FROM cells GROUP BY source, feature
"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied scores their average rank.
FEATURE_AUC = f"""
    WITH cells AS (
        SELECT label, generate_subscripts(numerics, 1) - 1 AS feature, unnest(numerics) AS x FROM ({LABELLED_PAGES})
    ),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
        FROM cells
    )
    SELECT feature::INTEGER AS feature,
           count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(r * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY feature
"""

ROC_CURVE = f"""
    SELECT DISTINCT numerics[1] AS threshold,
           (sum(label) OVER from_top)::BIGINT AS tp, (sum(1 - label) OVER from_top)::BIGINT AS fp,
           tp / nullif(sum(label) OVER (), 0) AS tpr, fp / nullif(sum(1 - label) OVER (), 0) AS fpr
    FROM ({LABELLED_PAGES}) WINDOW from_top AS (ORDER BY numerics[1] DESC)
"""
