"""How likely customers are to stop using their card, from how often they have used it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.trends import month_number, month_text
from cardwise.session import shared_dir

#: Calendar months of a period.
PERIOD = 3
#: What a month counts against the one after it: 1 forgets nothing.
FADES = (1.0, 0.97, 0.9, 0.8)
#: Months at the usual customer's rate that are added to each history.
PRIORS = (0.5, 1.5, 5.0, 15.0)


def _histories(monthly: DataFrame, first: int, start: int) -> tuple[DataFrame, list[float]]:
    """Customers active before the month ``start``, with faded counts, and the months that each fade sees."""
    before = F.col("month") < start
    faded = [
        F.sum(F.when(before, F.col("n") * F.pow(F.lit(fade), F.lit(start - 1) - F.col("month"))).otherwise(0.0)).alias(f"used{i}")
        for i, fade in enumerate(FADES)
    ]
    stopped = ~F.max((F.col("month") >= start) & (F.col("month") < start + PERIOD))
    histories = monthly.groupBy("ssn").agg(*faded, stopped.alias("stopped"), F.max(before).alias("known")).where("known")
    return histories, [sum(fade**age for age in range(start - first)) for fade in FADES]


def _no_use(used: Column, months: float, rate: float, prior: float) -> Column:
    """Probability of no transaction in a period, if rates vary like a gamma distribution around the usual one."""
    total = prior + months
    return F.pow(F.lit(total / (total + PERIOD)), used + prior * rate)


def _score(monthly: DataFrame, first: int, start: int) -> DataFrame:
    """Stop probabilities for the period from ``start``, by the fade and prior that served best one period earlier."""
    def rates(histories: DataFrame, months: list[float]) -> list[float]:
        usual = histories.agg(*[F.percentile_approx(f"used{i}", 0.5) for i in range(len(FADES))]).first()
        return [(used or 0.0) / (span or 1.0) for used, span in zip(usual, months, strict=True)]

    choices = [(i, prior) for i in range(len(FADES)) for prior in PRIORS]
    best = choices[1]
    if start - PERIOD > first:
        earlier, months = _histories(monthly.where(F.col("month") < start), first, start - PERIOD)
        usual = rates(earlier, months)

        def surprise(i: int, prior: float) -> Column:
            p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), _no_use(F.col(f"used{i}"), months[i], usual[i], prior)))
            return F.avg(-F.log(F.when(F.col("stopped"), p).otherwise(1 - p)))

        losses = earlier.agg(*[surprise(*choice) for choice in choices]).first()
        if losses[0] is not None:
            best = choices[losses.index(min(losses))]
    histories, months = _histories(monthly, first, start)
    i, prior = best
    chance = _no_use(F.col(f"used{i}"), months[i], rates(histories, months)[i], prior)
    return histories.select("ssn", F.lit(start).alias("start"), chance.alias("stop_probability"), "stopped")


def churn_scores(transactions: DataFrame) -> DataFrame:
    """Each customer's probability of no transaction in the last three known months, and in the next three.

    Returns ssn, period (its first month), stop_probability, and stopped, which is NULL for
    the months to come. Customers count from their first transaction before the period.
    Every score uses only months before its period, so the known one tells how far the
    other can be trusted. Customers are reduced to their months first; the driver
    sees single figures only. Rows without customer or date take no part.
    """
    shared_dir(transactions.sparkSession)
    monthly = transactions.where("cust_ssn is not null and timeid is not null").groupBy(
        F.col("cust_ssn").alias("ssn"), month_number(F.col("timeid")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, ahead = span.first if span.last is not None else 0, (span.last or 0) + 1
    known = _score(monthly, first, ahead - PERIOD)
    coming = _score(monthly, first, ahead).withColumn("stopped", F.lit(None).cast("boolean"))
    return known.unionByName(coming).select("ssn", month_text(F.col("start")).alias("period"), "stop_probability", "stopped")
