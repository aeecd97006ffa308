"""Data-quality rules, suites, the run store and run summaries.

A suite is a named list of rules. :func:`validate` evaluates all of a
suite's row-level rules in one aggregate over the batch and the
schema-level rules from the schema alone, then emits one result row per
rule. A column that is missing fails its rules without raising; an empty
suite gives no rows and reads nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schemas import RULE_RESULT_SCHEMA

RUN_SUFFIX = "-checkpoint-run"


@dataclass(frozen=True)
class Rule:
    """One expectation: its type, the column it checks and its arguments."""

    rule: str
    column: str | None = None
    min_value: int | None = None
    max_value: int | None = None
    type_: str | None = None


def column_count_between(lo: int = 1, hi: int = 10_000_000) -> Rule:
    return Rule("expect_table_column_count_to_be_between", None, lo, hi)


def not_null(col: str) -> Rule:
    return Rule("expect_column_values_to_not_be_null", col)


def column_exists(col: str) -> Rule:
    return Rule("expect_column_to_exist", col)


def column_type(col: str, type_: str = "TIMESTAMP") -> Rule:
    return Rule("expect_column_values_to_be_of_type", col, type_=type_)


def row_count_between(lo: int | None = 1, hi: int | None = None) -> Rule:
    return Rule("expect_table_row_count_to_be_between", None, lo, hi)


def not_empty() -> Rule:
    """The table has at least one row."""
    return row_count_between(1, None)


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...]


# The serving table's five rules: columns exist in a sane number, the key
# and bar time are never NULL, volume exists and time is a timestamp.
SERVING_CORE = Suite("serving_core", (
    column_count_between(1, 10_000_000),
    not_null("record_id"),
    column_exists("volume"),
    not_null("time"),
    column_type("time", "TIMESTAMP"),
))

SERVING_EMPTY = Suite("serving_empty", ())

NOT_EMPTY = Suite("not_empty", (not_empty(),))

# Type names a rule may ask for, and the Spark types that satisfy them.
_TYPE_MATCHES = {
    "TIMESTAMP": (T.TimestampType, T.TimestampNTZType),
    "DATE": (T.DateType,),
    "STRING": (T.StringType,),
    "DOUBLE": (T.DoubleType,),
    "FLOAT": (T.FloatType,),
    "BIGINT": (T.LongType,),
    "INT": (T.IntegerType,),
    "BOOLEAN": (T.BooleanType,),
}


def _field(df: DataFrame, name: str | None) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name == name:
            return f
    return None


def _result(suite: str, rule: Rule, success: Column, observed: Column, unexpected: Column) -> Column:
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.column).cast("string").alias("column_name"),
        success.cast("boolean").alias("success"),
        observed.cast("string").alias("observed"),
        unexpected.cast("long").alias("unexpected_count"),
    )


def validate(df: DataFrame, suite: Suite) -> DataFrame:
    """One result row per rule of ``suite``, from a single pass over ``df``."""
    spark = df.sparkSession
    if not suite.rules:
        return spark.createDataFrame([], RULE_RESULT_SCHEMA)
    metrics: dict[str, Column] = {"_rows": F.count(F.lit(1))}
    for i, rule in enumerate(suite.rules):
        if rule.rule == "expect_column_values_to_not_be_null" and _field(df, rule.column) is not None:
            metrics[f"_nulls{i}"] = F.count_if(F.col(rule.column).isNull())
    agg = df.agg(*[c.alias(n) for n, c in metrics.items()])
    rows = F.col("_rows")
    results = []
    null_long = F.lit(None).cast("long")
    null_text = F.lit(None).cast("string")
    for i, rule in enumerate(suite.rules):
        field = _field(df, rule.column)
        if rule.rule == "expect_table_column_count_to_be_between":
            n = len(df.columns)
            ok = (rule.min_value is None or n >= rule.min_value) and (rule.max_value is None or n <= rule.max_value)
            results.append(_result(suite.name, rule, F.lit(ok), F.lit(str(n)), null_long))
        elif rule.rule == "expect_table_row_count_to_be_between":
            ok = F.lit(True)
            if rule.min_value is not None:
                ok = ok & (rows >= rule.min_value)
            if rule.max_value is not None:
                ok = ok & (rows <= rule.max_value)
            results.append(_result(suite.name, rule, ok, rows.cast("string"), null_long))
        elif rule.rule == "expect_column_to_exist":
            present = field is not None
            results.append(_result(suite.name, rule, F.lit(present), F.lit("true" if present else "false"), null_long))
        elif rule.rule == "expect_column_values_to_be_of_type":
            wanted = _TYPE_MATCHES.get((rule.type_ or "").upper(), ())
            ok = field is not None and isinstance(field.dataType, wanted)
            observed = F.lit(type(field.dataType).__name__) if field is not None else null_text
            results.append(_result(suite.name, rule, F.lit(ok), observed, null_long))
        elif rule.rule == "expect_column_values_to_not_be_null":
            if field is None:
                results.append(_result(suite.name, rule, F.lit(False), null_text, null_long))
            else:
                nulls = F.col(f"_nulls{i}")
                pct = F.when(rows > 0, F.format_string("%.6f", nulls * 100.0 / rows))
                results.append(_result(suite.name, rule, nulls == 0, pct, nulls))
        else:
            raise ValueError(f"unknown rule {rule.rule!r}")
    return agg.select(F.inline(F.array(*results)))


def run_name(run_time: dt.datetime) -> str:
    """The stored name of a run: its UTC start as yyyyMMdd-HHmmss, then the suffix."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_time.strftime("%Y%m%d-%H%M%S") + RUN_SUFFIX


def as_run(results: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Rule results stamped with their run's name and time."""
    ts = run_time if run_time.tzinfo else run_time.replace(tzinfo=dt.timezone.utc)
    return results.select(
        F.lit(run_name(run_time)).alias("run_name"),
        F.lit(ts).cast("timestamp").alias("run_time"),
        *RULE_RESULT_SCHEMA.fieldNames(),
    )


def summarize(runs: DataFrame) -> DataFrame:
    """Pass and fail counts and a verdict for every (run_name, suite).

    Rows equal in all columns count once; a rule is (rule, column_name),
    NULL column_name being a value.
    """
    one = runs.distinct()
    rule = F.struct("rule", "column_name")
    return one.groupBy("run_name", "suite").agg(
        F.min("run_time").alias("run_time"),
        F.count_distinct(rule).alias("n_rules"),
        F.count_distinct(F.when(F.col("success"), rule)).alias("n_passed"),
        F.count_distinct(F.when(~F.col("success"), rule)).alias("n_failed"),
    ).withColumn("success", F.col("n_failed") == 0)


def latest_rule_status(runs: DataFrame) -> DataFrame:
    """The most recent result of each (suite, rule, column_name), and its failure count."""
    one = runs.distinct()
    latest = F.max_by(
        F.struct("run_name", "run_time", "success", "observed", "unexpected_count"),
        F.struct("run_time", "run_name"),
    )
    return one.groupBy("suite", "rule", "column_name").agg(
        latest.alias("_last"),
        F.count_distinct(F.when(~F.col("success"), F.col("run_name"))).alias("n_failed_runs"),
    ).select("suite", "rule", "column_name", "_last.*", "n_failed_runs")


def validation_batch(df: DataFrame, limit: int | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The rows a run validates: the first ``limit`` in ``order_by`` order, or all rows."""
    if limit is None:
        return df
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(limit)
