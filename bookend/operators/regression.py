"""Additive models over categorical features, with one table of effects per feature.

Every level of every feature gets an effect, regardless of cardinality or frequency. Only scalar
statistics, such as two variances per feature, are collected to the driver.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from bookend.functions.sql import assign, named_columns
from bookend.operators.lookup import lookup, materialize_with_size
from bookend.operators.ranks import percentiles
from bookend.sources.scratch import keep

# Summarizes ``residual`` per key: count (``size``), location (``centre``) and variance (``noise``).
SummaryFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

_STEPS_PER_UNIT = 10_000


def means(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize residuals by their mean, which minimizes squared error."""
    moments = named_columns(
        size="count(*)", centre="avg(residual)", noise="var_samp(residual)"
    )
    return rows.groupBy(*key).agg(*moments)


def medians(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize residuals by their median, which minimizes absolute error and resists outliers."""
    quantized = rows.selectExpr(
        *key, f"bigint(round(residual * {_STEPS_PER_UNIT})) AS step"
    )
    quartiles = percentiles(
        quantized, key, "step", low=25, below=50, above=50.000001, high=75
    )
    # For normal noise, the IQR is 1.349 sigma and the median's standard error is 1.253x the mean's.
    return quartiles.selectExpr(
        *key,
        "size",
        f"(below + above) / {2 * _STEPS_PER_UNIT} AS centre",
        f"pow((high - low) / {_STEPS_PER_UNIT} * 1.253 / 1.349, 2) AS noise",
    )


def predict(
    train_df: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    summarize: SummaryFunction,
    untrained: float,
) -> DataFrame:
    """Fit ``label`` on the ``features`` of ``train_df`` and add a ``prediction`` to ``rows``.

    Features must be non-null and are fitted in order, each on the residuals of the previous ones.
    Effects are shrunk by the fraction attributable to noise, and unseen levels have zero effect.
    If ``train_df`` is empty, the prediction is ``untrained``.
    """
    train_df = keep(
        train_df.selectExpr(*features, "0 AS _all", "double(label) AS residual")
    )
    global_stats = summarize(train_df, ["_all"]).select("centre").first()
    baseline = global_stats.centre if global_stats else untrained
    train_df = assign(train_df, residual=f"residual - double({baseline})")
    rows = assign(rows, prediction=f"double({baseline})")
    for feature in features:
        effects = materialize_with_size(
            _shrink_effects(keep(summarize(train_df, [feature])), feature)
        )
        train_df = assign(
            lookup(train_df, effects, [feature]), residual="residual - _effect"
        ).drop("_effect")
        rows = assign(
            lookup(rows, effects, [feature]),
            prediction="prediction + ifnull(_effect, 0)",
        )
        rows = rows.drop("_effect")
    return rows


def _shrink_effects(level_stats: DataFrame, feature: str) -> DataFrame:
    """Estimate each level's ``_effect`` by empirical Bayes, capping shrinkage to break ties."""
    pooled_var_expr = "ifnull(try_divide(sum((size - 1) * noise), sum(size - 1)), 0)"
    explained_var_expr = f"ifnull((sum(size * centre * centre) - count(*) * {pooled_var_expr}) / sum(size), 0)"
    noise_var, signal_var = level_stats.selectExpr(
        pooled_var_expr, explained_var_expr
    ).first()
    prior_weight = noise_var / max(signal_var, noise_var / 1000) if noise_var else 0
    return level_stats.selectExpr(
        feature, f"centre * size / (size + double({prior_weight})) AS _effect"
    )
