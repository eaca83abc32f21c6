"""Approximate distinct counts that stay exact where counts are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.operators.joins import join_dimension
from skilldemand.session import staged


def approx_distinct(df: DataFrame, key: str, value: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """``key, approx`` estimating the distinct ``value`` count per ``key``.

    A HyperLogLog++ sketch per key (relative standard deviation ``rsd``)
    gives the estimate without shuffling the (key, value) pairs. Keys whose
    estimate falls below ``exact_below`` are recounted exactly; at that size
    the exact count is cheap, and small counts come out exact. ``df`` is
    read twice and may repeat its pairs.
    """
    est = staged(df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("approx")), "estimates")
    small = est.where(F.col("approx") < exact_below).select(key)
    exact = (
        join_dimension(df, small, [key], "left_semi")
        .select(key, value)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, key, "left").select(key, F.coalesce("exact", "approx").cast("bigint").alias("approx"))
