"""Declarative data-quality checks.

Each ``check_*`` returns the violating rows (or groups) as a DataFrame; a check passes when that
frame is empty. :func:`quality_report` evaluates many checks and returns one row per check with
its failure count and status. NULL values never violate ``unique``, ``accepted_values`` or
``relationships``; only ``not_null`` looks at them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.functions.labels import first_match_label


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (compared exactly), with their counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with that ``key``."""
    from tollgate.operators.joins import Lookup

    parents = parent.select(F.col(key).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        Lookup(parents).frame, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations held by two or more rows."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_contract(df: DataFrame, schema: StructType) -> DataFrame:
    """Differences between a frame's columns and a declared contract, as rows of
    (column_name, expected_type, actual_type); empty when names, order and types agree."""
    expected = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    rows = []
    exp_map, act_map = dict(expected), dict(actual)
    for name, t in expected:
        if act_map.get(name) != t:
            rows.append((name, t, act_map.get(name)))
    for name, t in actual:
        if name not in exp_map:
            rows.append((name, None, t))
    if not rows and [n for n, _ in expected] != [n for n, _ in actual]:
        rows.append(("<column order>", ",".join(n for n, _ in expected), ",".join(n for n, _ in actual)))
    return df.sparkSession.createDataFrame(rows, "column_name string, expected_type string, actual_type string")


class ContractViolation(ValueError):
    """Raised instead of writing a table whose columns differ from its contract."""


def enforce_contract(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` unchanged when it matches the contract, else raise :class:`ContractViolation`.

    Only the schemas are compared, so no data is read."""
    expected = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if expected != actual:
        missing = [e for e in expected if e not in actual]
        extra = [a for a in actual if a not in expected]
        raise ContractViolation(f"columns differ from the contract: missing {missing}, unexpected {extra}")
    return df


def check_freshness(df: DataFrame, column: str, as_of, warn_after_hours: float = 24, error_after_hours: float = 48,
                    source: str | None = None) -> DataFrame:
    """Age in hours of the newest value of ``column`` at ``as_of``: status ``error`` past
    ``error_after_hours`` or when there is no value at all, ``warn`` past ``warn_after_hours``,
    else ``pass``."""
    from tollgate.functions.temporal import date_bound

    newest = F.max(F.col(column))
    out = df.agg(newest.alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), date_bound(as_of)) / F.lit(3_600_000_000.0)
    out = out.withColumn("age_hours", age.cast("double"))
    status = first_match_label(
        [
            (F.col("max_loaded_at").isNull(), "error"),  # an empty source is not fresh
            (F.col("age_hours") > error_after_hours, "error"),
            (F.col("age_hours") > warn_after_hours, "warn"),
        ],
        "pass",
    )
    out = out.withColumn("status", status)
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "max_loaded_at", "age_hours", "status")
    return out


@dataclass
class Check:
    """One declared test: ``kind`` is ``not_null``, ``unique``, ``accepted_values``,
    ``relationships`` or ``unique_combination``."""

    table_name: str
    kind: str
    columns: Sequence[str]
    values: Sequence[object] = field(default_factory=tuple)
    parent: DataFrame | None = None
    parent_key: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def _failure_count(df: DataFrame, check: Check) -> DataFrame:
    """One row (table_name, test, column_name, failures) for a check other than not_null."""
    if check.kind == "unique":
        violations = check_unique(df, check.columns[0])
    elif check.kind == "accepted_values":
        violations = check_accepted_values(df, check.columns[0], check.values)
    elif check.kind == "relationships":
        violations = check_relationship(df, check.columns[0], check.parent, check.parent_key)
    elif check.kind == "unique_combination":
        violations = check_unique_combination(df, check.columns)
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check.table_name).alias("table_name"), F.lit(check.kind).alias("test"),
        F.lit(check.column_name).alias("column_name"), "failures"
    )


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check],
                   null_counts: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """Evaluate ``checks`` and return one row per check:
    (table_name, test, column_name, failures, status).

    ``null_counts`` (table, then column) holds NULLs that were counted while a table was written; these
    not_null checks read nothing. The others of one table are counted in a single aggregate pass over it;
    each other check is its own small aggregate. The union of the results is a few rows."""
    parts = []
    by_table: dict[str, list[Check]] = {}
    counted = []
    for c in checks:
        if c.kind == "not_null" and c.columns[0] in (null_counts or {}).get(c.table_name, {}):
            counted.append((c.table_name, c.kind, c.columns[0], null_counts[c.table_name][c.columns[0]]))
        elif c.kind == "not_null":
            by_table.setdefault(c.table_name, []).append(c)
        else:
            parts.append(_failure_count(tables[c.table_name], c))
    for table_name, nn in by_table.items():
        counts = tables[table_name].agg(
            *[F.count_if(F.col(c.columns[0]).isNull()).cast("bigint").alias(f"c{i}") for i, c in enumerate(nn)]
        )
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c.columns[0]).alias("column_name"), F.col(f"c{i}").alias("failures"))
                          for i, c in enumerate(nn)])
            ).alias("r")
        )
        parts.append(stacked.select(F.lit(table_name).alias("table_name"), F.lit("not_null").alias("test"),
                                    "r.column_name", "r.failures"))
    if counted:
        spark = next(iter(tables.values())).sparkSession
        parts.append(spark.createDataFrame(counted, "table_name string, test string, column_name string, failures bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
