"""Store revenue and product demand forecasts, backtested on the most recent weeks.

Both are evaluated on absolute error, which the median minimises, so both estimate a series' level
with a recency-weighted trimmed mean. This is robust to outliers such as mistyped prices, store
closures and festival weeks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    is_sale,
    round_money,
    net_amount,
    zero_if_null,
    sum_where,
    units,
)
from salesmart.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Holdout forecasts with the total absolute errors of the model and the baseline."""

    forecasts: DataFrame
    model_error: float
    baseline_error: float


def store_revenue_backtest(
    lines: DataFrame, horizon: int = 28, half_life: float = 28
) -> Backtest:
    """Forecast each store's revenue for the last ``horizon`` days from the preceding history.

    The forecast is the store's level multiplied by a chain-wide weekday factor. The baseline is the
    store's mean over the ``horizon`` days immediately before the holdout period.
    """
    latest_date = _get_latest_business_date(lines)
    daily_revenue = _zero_fill_series(
        lines.groupBy(
            "store_id", F.datediff(latest_date, "business_date").alias("age")
        ).agg(round_money(F.sum(net_amount())).alias("value")),
        "store_id",
        horizon,
    ).withColumn("weekday", F.col("age") % 7)
    train = daily_revenue.filter(F.col("age") >= horizon).withColumn(
        "value", F.col("value").cast("double")
    )

    chain_totals = train.groupBy("weekday", "age").agg(F.sum("value").alias("total"))
    factor = F.try_divide(
        F.median("total"), chain_totals.agg(F.median("total")).scalar()
    )
    # Safe to broadcast: at most seven rows.
    weekday_factors = F.broadcast(
        materialize(chain_totals.groupBy("weekday").agg(factor.alias("factor")))
    )
    factor = F.coalesce("factor", F.lit(1.0))

    seasonally_adjusted = train.join(weekday_factors, "weekday", "left").withColumn(
        "value", F.try_divide("value", factor)
    )
    recent_mean = sum_where(F.col("age") < 2 * horizon, F.col("value")) / horizon
    return _evaluate(
        daily_revenue.filter(F.col("age") < horizon)
        .join(
            _estimate_recent_level(
                seasonally_adjusted, "store_id", half_life, middle=0.5
            ),
            "store_id",
            "left",
        )
        .join(train.groupBy("store_id").agg(recent_mean.alias("baseline")), "store_id")
        .join(weekday_factors, "weekday", "left")
        .select(
            "store_id",
            F.date_sub(latest_date, "age").alias("business_date"),
            F.col("value").alias("actual_revenue"),
            (zero_if_null("level") * factor).alias("forecast_revenue"),
            "baseline",
        )
    )


def product_demand_backtest(
    lines: DataFrame, horizon: int = 4, half_life: float = 13
) -> Backtest:
    """Forecast each product's units for the last ``horizon`` weeks from the preceding history.

    Weeks are counted back from the latest business date. The baseline repeats the last week before
    the holdout period.
    """
    latest_date = _get_latest_business_date(lines)
    age_weeks = F.floor(F.datediff(latest_date, "business_date") / 7).cast("int")
    grouped_sales = lines.filter(is_sale()).groupBy(
        "product_code", age_weeks.alias("age")
    )
    weekly_units = _zero_fill_series(
        grouped_sales.agg(units(F.sum("qty")).alias("value")), "product_code", horizon
    )
    train = weekly_units.filter(F.col("age") >= horizon).withColumn(
        "value", F.col("value").cast("double")
    )
    baseline = train.filter(F.col("age") == horizon).select(
        "product_code", F.col("value").alias("baseline")
    )
    return _evaluate(
        weekly_units.filter(F.col("age") < horizon)
        .join(
            _estimate_recent_level(train, "product_code", half_life, middle=0.1),
            "product_code",
        )
        .join(baseline, "product_code")
        .select(
            "product_code",
            F.date_sub(latest_date, F.col("age") * 7 + 6).alias("week_start"),
            F.col("value").alias("actual_units"),
            F.col("level").alias("forecast_units"),
            "baseline",
        )
    )


def _get_latest_business_date(lines: DataFrame) -> Column:
    return F.lit(lines.agg(F.max("business_date")).first()[0]).cast("date")


def _zero_fill_series(totals: DataFrame, key: str, horizon: int) -> DataFrame:
    """Zero-fill each series from its oldest ``age`` onward; drop series with no training data."""
    series_window = Window.partitionBy(key)
    previous_age = F.coalesce(
        F.lag("age").over(series_window.orderBy("age")), F.lit(-1)
    )
    return materialize(
        totals.withColumns(
            {
                "ages": F.sequence("age", previous_age + 1),
                "oldest": F.max("age").over(series_window),
            }
        )
        .filter(F.col("oldest") >= horizon)
        .select(key, "value", F.posexplode("ages").alias("since", "age"))
        .select(
            key,
            "age",
            zero_if_null(F.when(F.col("since") == 0, F.col("value"))).alias("value"),
        )
    )


def _estimate_recent_level(
    train: DataFrame, key: str, half_life: float, middle: float
) -> DataFrame:
    """Estimate each series' ``level`` as a weighted trimmed mean, keeping the ``middle`` fraction.

    Weights halve with every ``half_life`` of age. A small ``middle`` approximates the median.
    """
    series_window = Window.partitionBy(key)
    weight = F.pow(0.5, F.col("age") / half_life)
    cum_weight = F.col("reached")
    total_weight = F.col("total")
    lower_bound = total_weight * (1 - middle) / 2
    upper_bound = total_weight * (1 + middle) / 2
    trimmed_weight = F.least(cum_weight, upper_bound) - F.greatest(
        cum_weight - weight, lower_bound
    )
    return (
        train.dropna(subset="value")
        .withColumn(
            "reached", F.sum(weight).over(series_window.orderBy("value", "age"))
        )
        .withColumn("total", F.max("reached").over(series_window))
        .filter(trimmed_weight > 0)
        .groupBy(key)
        .agg(
            (F.sum(F.col("value") * trimmed_weight) / F.sum(trimmed_weight)).alias(
                "level"
            )
        )
    )


def _evaluate(holdout: DataFrame) -> Backtest:
    """Compute total absolute errors. The last three columns must be actual, forecast, baseline."""
    holdout = materialize(holdout)
    actual, *predictions = map(F.col, holdout.columns[-3:])
    errors = holdout.agg(
        *(zero_if_null(F.sum(F.abs(pred - actual))) for pred in predictions)
    ).first()
    log.info("held-out absolute error: model %.2f, baseline %.2f", *errors)
    return Backtest(holdout.drop("baseline"), *errors)
