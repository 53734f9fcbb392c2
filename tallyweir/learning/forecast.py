"""Monthly outflow forecasts for active accounts.

Monthly spending is long-tailed, so the mean overestimates a typical month. The forecast blends an account's
mean, median and recent outflow, with weights selected by backtesting on all earlier months across all accounts.
"""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from tallyweir.functions.dates import month_number
from tallyweir.functions.money import outflow_cents
from tallyweir.operators.frames import typed_literal, with_columns_once
from tallyweir.storage.scratch import materialize

_RECENT_MONTHS = 3
_BLEND_TYPE = "struct<mean: double, median: double, recent: double>"


class BlendWeights(NamedTuple):
    """Weights for an account's mean, median and recent monthly outflow."""

    mean: float
    median: float
    recent: float


# The plain mean is listed first so that it wins ties.
_CANDIDATE_BLENDS = [
    BlendWeights(
        scale * (4 - median - recent) / 4, scale * median / 4, scale * recent / 4
    )
    for scale in (1.0, 0.95, 0.9, 1.05)
    for median in range(5)
    for recent in range(5 - median)
]


def forecast_outflow(entries_df: DataFrame, month: datetime.date) -> DataFrame:
    """Return the forecast, baseline (mean) and actual outflow for each account with spending in the previous month."""
    target_month = month.year * 12 + month.month
    histories_df = materialize(_build_outflow_histories(entries_df))
    weights = typed_literal(
        fit_blend(histories_df, target_month)._asdict(), _BLEND_TYPE
    )
    return _build_forecast_features(histories_df, lit([target_month])).select(
        "account_id",
        _blended_forecast(weights).alias("forecast_cents"),
        col("mean").alias("baseline_cents"),
        col("actual").alias("actual_cents"),
    )


def fit_blend(histories_df: DataFrame, target_month: int) -> BlendWeights:
    """Return the weights with the lowest absolute error over all earlier months that follow a month with outflow."""
    next_months = transform(map_keys("outflows"), lambda month: month + 1)
    backtest_df = _build_forecast_features(
        histories_df, F.filter(next_months, lambda month: month < target_month)
    )
    candidates = typed_literal(
        [weights._asdict() for weights in _CANDIDATE_BLENDS], f"array<{_BLEND_TYPE}>"
    )
    grid_df = backtest_df.select("*", posexplode(candidates).alias("choice", "blend"))
    # Sum integer cents rather than doubles, so the total doesn't depend on summation order.
    total_error = F.sum(
        F.abs(_blended_forecast(col("blend")) - col("actual"))
        .cast("long")
        .cast("decimal(28,0)")
    )
    errors = dict(grid_df.groupBy("choice").agg(total_error).collect())
    return _CANDIDATE_BLENDS[min(sorted(errors), key=errors.get, default=0)]


def _build_outflow_histories(entries_df: DataFrame) -> DataFrame:
    """Collect each account's ``outflows`` into a map keyed by month number, bounded in size by the calendar."""
    outflows_df = entries_df.filter("signed_amount_cents < 0 and date is not null")
    monthly_df = outflows_df.groupBy(
        "account_id", month_number("date").alias("month")
    ).agg(F.sum(outflow_cents()).alias("cents"))
    return monthly_df.groupBy("account_id").agg(
        F.min("month").alias("first_month"),
        map_from_entries(collect_list(struct("month", "cents"))).alias("outflows"),
    )


def _build_forecast_features(
    histories_df: DataFrame, target_months: Column
) -> DataFrame:
    """Compute historical features and the actual outflow for each target month and account active the month before."""

    def get_outflow(month: Column) -> Column:
        return zeroifnull(try_element_at("outflows", month))

    def array_mean(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x) / size(
            values
        )

    target_month = col("target")
    past_outflows = col("past")
    active_df = histories_df.withColumn("target", explode(target_months)).filter(
        get_outflow(target_month - 1) > 0
    )
    lookback_df = with_columns_once(
        active_df,
        past=transform(sequence(target_month - 1, "first_month"), get_outflow),
    )
    middle_values = F.slice(
        sort_array(past_outflows),
        expr("int((size(past) + 1) div 2)"),
        2 - size(past_outflows) % 2,
    )
    return with_columns_once(
        lookback_df,
        mean=array_mean(past_outflows),
        median=array_mean(middle_values),
        recent=array_mean(F.slice(past_outflows, 1, _RECENT_MONTHS)),
        actual=get_outflow(target_month),
    )


def _blended_forecast(weights: Column) -> Column:
    return sum(weights[name] * col(name) for name in BlendWeights._fields)
