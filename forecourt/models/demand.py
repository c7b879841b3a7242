"""Forecast daily workshop visits per vehicle model.

A forecast is the model's recent daily mean multiplied by a weekday factor and a seasonal factor.
The factors are pooled across models, since rare models have too few visits to estimate their own.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from forecourt.functions.text import upper_trim
from forecourt.session import materialize

# Use whole weeks so that weekdays stay aligned.
_RECENT_DAYS = 56
_YEAR_DAYS = 364

# Weight of each year relative to the following year.
_YEARLY_DECAY = 0.5

# Pseudocount added to observed and expected visits, which shrinks each factor towards 1.
_PRIOR_VISITS = 20


def _compute_seasonal_factors(totals: Counter[int], horizon: int) -> list[float]:
    """Return a multiplier on the recent daily mean for each day of the forecast horizon.

    `totals` is keyed by day offset from the cutoff. The seasonal factor compares the same period
    in earlier years with the weeks preceding it, so it also captures business growth. All years
    contribute, with recent years weighted most.
    """

    def smoothed_ratio(observed: float, expected: float) -> float:
        return (observed + _PRIOR_VISITS) / (expected + _PRIOR_VISITS)

    first_day = min(totals, default=0)
    by_weekday = [0.0] * 7
    period = 0.0
    baseline = 0.0
    for day, visits in sorted(totals.items()):
        by_weekday[day % 7] += visits * _YEARLY_DECAY ** ((-day - 1) // _YEAR_DAYS)
        years_ago = -((day + _RECENT_DAYS) // _YEAR_DAYS)
        start = -years_ago * _YEAR_DAYS
        if years_ago and start - _RECENT_DAYS >= first_day and day < start + horizon:
            weighted = visits * _YEARLY_DECAY ** (years_ago - 1)
            period = period + weighted * (day >= start)
            baseline = baseline + weighted * (day < start)
    seasonal_factor = smoothed_ratio(period, baseline * horizon / _RECENT_DAYS)
    weekday_factors = [
        smoothed_ratio(visits, sum(by_weekday) / 7) for visits in by_weekday
    ]
    return [seasonal_factor * weekday_factors[day % 7] for day in range(horizon)]


def forecast_visits(visits: DataFrame, cutoff: date, horizon: int = 28) -> DataFrame:
    """Return a daily `forecast` per model for `horizon` days from `cutoff`, fitted on prior days.

    `actual` is the number of visits recorded for that day.
    """
    offset = datediff("service_date", lit(cutoff))
    daily_visits = materialize(
        visits.filter(
            isnotnull("model") & (col("service_date") < cutoff + timedelta(horizon))
        )
        .groupBy(upper_trim("model").alias("model"), "service_date")
        .agg(count("*").alias("actual"))
    )
    history = daily_visits.filter(offset < 0)
    totals = Counter(dict(history.groupBy(offset).agg(F.sum("actual")).collect()))
    recent_visits = F.sum(when(offset >= -_RECENT_DAYS, col("actual")).otherwise(0))
    days_observed = least(-F.min(offset), lit(_RECENT_DAYS))
    return (
        history.groupBy("model")
        .agg((recent_visits / days_observed).alias("mean"))
        .select(
            "*",
            posexplode(lit(_compute_seasonal_factors(totals, horizon))).alias(
                "ahead", "factor"
            ),
        )
        .withColumn("service_date", date_add(lit(cutoff), "ahead"))
        .join(daily_visits, ["model", "service_date"], "left")
        .select(
            "model",
            "service_date",
            zeroifnull("actual").alias("actual"),
            (col("mean") * col("factor")).alias("forecast"),
        )
    )
