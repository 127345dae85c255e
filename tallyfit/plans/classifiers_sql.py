"""DuckDB reference SQL for the deterministic queries in ``classifiers``."""

from tallyfit.plans.features_sql import PAGE_CTES

# Full-batch gradient descent with step size 10 for up to 60 iterations. The result is the single-row CTE ``fitted``.
_FITTED_MODEL_CTES = f"""
    WITH RECURSIVE {PAGE_CTES},
    examples AS MATERIALIZED (SELECT * FROM scaled),
    descent (n_updates, weights, update_length) AS (
        SELECT 0, [0::DOUBLE FOR mean IN means], 0::DOUBLE FROM scaler
        UNION ALL
        SELECT n_updates + 1, list(weight - change ORDER BY slot), sqrt(sum(change * change))
        FROM (
            SELECT n_updates, slot, weight, 10 / sqrt(n_updates + 1) * avg(error * x) AS change
            FROM (
                SELECT n_updates, error, generate_subscripts(features, 1) AS slot,
                       unnest(features) AS x, unnest(weights) AS weight
                FROM (
                    SELECT *, 1 / (1 + exp(-list_dot_product(weights, features))) - label AS error
                    FROM descent, examples
                    WHERE n_updates < 60 AND NOT (
                        n_updates > 1 AND update_length < 0.001 * greatest(sqrt(list_dot_product(weights, weights)), 1)
                    )
                )
            )
            GROUP BY n_updates, slot, weight
        )
        GROUP BY n_updates
    ),
    fitted AS (SELECT * FROM descent ORDER BY n_updates DESC LIMIT 1)
"""

LOGISTIC_WEIGHTS = f"""
    {_FITTED_MODEL_CTES}
    SELECT (generate_subscripts(weights, 1) - 1)::INTEGER AS slot, unnest(weights) AS weight, n_updates FROM fitted
"""

LOGISTIC_SCORES = f"""
    {_FITTED_MODEL_CTES}
    SELECT line_id, url, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction,
           CASE WHEN margin > 0 THEN 'evergreen' ELSE 'ephemeral' END AS class_name
    FROM (SELECT *, list_dot_product(weights, features) AS margin FROM new_scaled, fitted)
"""

LOGISTIC_EVALUATION = f"""
    {_FITTED_MODEL_CTES},
    margins AS (SELECT label, list_dot_product(weights, features) AS m FROM examples, fitted),
    ranked AS (SELECT *, rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2 AS r FROM margins)
    SELECT count(*) FILTER (label = 1 AND m > 0) AS tp, count(*) FILTER (label = 0 AND m > 0) AS fp,
           count(*) FILTER (label = 0 AND m <= 0) AS tn, count(*) FILTER (label = 1 AND m <= 0) AS fn,
           (tp / nullif(tp + fn, 0) + tn / nullif(fp + tn, 0)) / 2 AS auc_classes,
           (sum(r * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc_scores
    FROM ranked
"""
