"""Reallocation of a fixed daily budget across campaigns using their fitted response curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, when, zeroifnull

from fairtouch.functions.channels import CAMPAIGN_TAGS
from fairtouch.runtime import materialize_with_metrics

_TRIALS_PER_PASS = 256
_PASSES = 5


def reallocate_budget(curves: DataFrame, max_change: float = 0.3) -> DataFrame:
    """Return the daily cost and credit per campaign that maximize credit at the same total cost.

    ``curves`` come from :func:`~fairtouch.reports.spend.response_curves`. They are valid only near
    the spend they were fitted to, so each campaign's relative change is capped at ``max_change``.
    At the optimum, all campaigns that have not reached this cap have the same marginal return.

    Optimization requires positive, diminishing returns. A campaign whose fitted ``elasticity`` is
    not between 0 and 1 keeps its current cost and is flagged as ``held``.
    """
    is_held = expr("(elasticity > 0 AND elasticity < 1) IS NOT TRUE")
    log_return = when(
        ~is_held, expr("ln(elasticity * typical_credit / typical_cost_cents)")
    )
    campaigns, bounds = materialize_with_metrics(
        curves.withColumns({"held": is_held, "log_return": log_return}),
        low=zeroifnull(F.min("log_return")),
        high=zeroifnull(F.max("log_return")),
    )

    def spend_multiplier(target_log_return: Column) -> Column:
        unclipped = exp(
            (col("log_return") - target_log_return) / (1 - col("elasticity"))
        )
        return when(col("held"), 1.0).otherwise(
            _clip(unclipped, 1 - max_change, 1 + max_change)
        )

    # Spend decreases as the target marginal return increases, so each grid search pass narrows
    # the interval in which total spend equals the budget.
    low = bounds["low"]
    step = bounds["high"] - bounds["low"]
    trials = campaigns.withColumn(
        "trial", expr(f"explode(sequence(1, {_TRIALS_PER_PASS}))")
    )
    for _ in range(_PASSES):
        step /= _TRIALS_PER_PASS
        excess = F.sum(
            col("typical_cost_cents")
            * (spend_multiplier(low + step * col("trial")) - 1)
        )
        over_budget = (
            trials.groupBy("trial").agg(excess.alias("excess")).filter("excess > 0")
        )
        low += step * over_budget.count()

    multiplier = spend_multiplier(lit(low))
    return campaigns.select(
        *CAMPAIGN_TAGS,
        "elasticity",
        "typical_cost_cents",
        "typical_credit",
        (col("typical_cost_cents") * multiplier).alias("planned_cost_cents"),
        (col("typical_credit") * F.pow(multiplier, "elasticity")).alias(
            "planned_credit"
        ),
        "held",
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
