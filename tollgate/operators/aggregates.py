"""Aggregations. Spark splits each into a map-side partial aggregate and a final aggregate, so a
hot key is reduced to one row per task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.numeric import percent


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_non_null(df: DataFrame, column: str, name: str = "non_null") -> DataFrame:
    return df.agg(F.count(F.col(column)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str = "distinct_values") -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def approx_count_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per group; ``rsd`` is the relative
    standard deviation (0.01 keeps the estimate well within 5% of the exact count)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(column), rsd).alias(name))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str], name: str = "count") -> DataFrame:
    """Frequency of each combination of values; NULL is a value of its own."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def describe_numeric(df: DataFrame, column: str, exact_digits: int | None = 9) -> DataFrame:
    """Count, mean, sample standard deviation (NULL below two values), minimum and maximum of
    the non-NULL values, as numbers (``DataFrame.describe`` returns text).

    With ``exact_digits`` the mean is the exact decimal sum (values read with that many
    decimals) divided by the count, so it does not depend on the order rows are added in."""
    c = F.col(column)
    mean = (F.sum(c.cast(f"decimal(38,{exact_digits})")).cast("double") / F.count(c) if exact_digits is not None
            else F.avg(c).cast("double"))
    return df.agg(
        F.count(c).alias("count"),
        mean.alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, per column, the number of rows where it is NULL (one pass)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def conditional_count(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint")


def share_of_total(grouped: DataFrame, count_column: str, name: str, digits: int = 2) -> DataFrame:
    """Each group's count as a percentage of the grand total, rounded half away from zero.

    Meant for an already aggregated frame with few rows (a handful of labels): the total is a
    window over all rows, which runs in one task."""
    total = F.sum(F.col(count_column)).over(Window.partitionBy())
    return grouped.withColumn(name, percent(F.col(count_column), total, digits))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, probabilities: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group; each reported value is a data value whose rank is
    within ``n / accuracy`` of the exact rank."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(*keys).agg(
        *[F.percentile_approx(c, p, accuracy).alias(name) for name, p in probabilities.items()]
    )


def grouped_measures(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """One row per key combination with the named aggregate measures (sums, means, maxima...)."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def label_distribution(df: DataFrame, column: str, count_name: str = "count", share_name: str = "share_pct",
                       digits: int = 2) -> DataFrame:
    """Count and share (rounded half away from zero) of rows per label of ``column``. Labels are
    few, so the total is a window over the aggregated rows."""
    grouped = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return share_of_total(grouped, count_name, share_name, digits)
