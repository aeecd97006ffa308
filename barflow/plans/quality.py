"""Validation jobs: checkpoint runs, the result store and run summaries.

A checkpoint run validates every row of the serving table against a suite
in one pass, appends the results to the result store under a run name built
from the run time, and summarises the run. The store is partitioned by run
day; storing a run rewrites only its day, dropping an earlier copy of the
same run name, so storing a run twice never duplicates it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators import quality as Q
from barflow.schemas import SERVING_COLUMNS, VALIDATION_RUN_SCHEMA
from barflow.session import new_work_dir, use_utc
from barflow.sources.tables import path_missing, read

# When the checkpoint run starts.
RUN_TIME = dt.datetime(2024, 4, 29, 6, 0, 0, tzinfo=dt.timezone.utc)

RUN_COLUMNS = VALIDATION_RUN_SCHEMA.fieldNames()

STORE_SCHEMA = T.StructType(VALIDATION_RUN_SCHEMA.fields + [T.StructField("run_day", T.StringType())])


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read(spark, data_dir, "serving_bars").select(*SERVING_COLUMNS)


def _day(col: str = "run_time"):
    return F.date_format(col, "yyyyMMdd")


def load_store(runs: DataFrame, store: str) -> None:
    """Write stored run results as a result store partitioned by run day."""
    runs.select(*RUN_COLUMNS, _day().alias("run_day")).write.partitionBy("run_day").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*RUN_COLUMNS)


def _run_day(run_time: dt.datetime) -> str:
    return (run_time.astimezone(dt.timezone.utc) if run_time.tzinfo else run_time).strftime("%Y%m%d")


def _replace_run(spark: SparkSession, rows: DataFrame, path: str, name: str, day: str) -> None:
    """Store a run's rows in its day partition, replacing an earlier copy of the run.

    Only that day's partition is rewritten; the day's other runs are kept
    exactly as they are.
    """
    schema = T.StructType(rows.schema.fields + [T.StructField("run_day", T.StringType())])
    try:
        stored = spark.read.schema(schema).parquet(path)
        kept = stored.where((F.col("run_day") == day) & (F.col("run_name") != name)).select(*rows.columns)
        rows = kept.unionByName(rows)
    except AnalysisException as error:
        if not path_missing(error):
            raise
    (
        rows.withColumn("run_day", F.lit(day))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_day")
        .parquet(path)
    )


def record_run(spark: SparkSession, results: DataFrame, store: str, run_time: dt.datetime) -> str:
    """Append a run's results to the store under its run name; returns the name."""
    name = Q.run_name(run_time)
    _replace_run(spark, Q.as_run(results, run_time).select(*RUN_COLUMNS), store, name, _run_day(run_time))
    return name


def summary_store(store: str) -> str:
    """Where run summaries are kept, beside the result store."""
    return f"{store.rstrip('/')}_summaries"


def checkpoint_run(
    spark: SparkSession, df: DataFrame, suite: Q.Suite, store: str, run_time: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Validate, store and summarise one run: (its stored results, its stored summary).

    The summary (rules evaluated, passed, failed and a verdict) is stored for
    every run, passing or not.
    """
    name = record_run(spark, Q.validate(df, suite), store, run_time)
    stored = read_store(spark, store).where(F.col("run_name") == name)
    _replace_run(spark, Q.summarize(stored), summary_store(store), name, _run_day(run_time))
    summary = spark.read.parquet(summary_store(store)).where(F.col("run_name") == name).drop("run_day")
    return stored, summary


def quality_checkpoint_serving(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The five-rule suite on every serving row, stored under a timestamped run name."""
    store = new_work_dir(spark, "validation-store")
    stored, _ = checkpoint_run(spark, _serving(spark, data_dir), Q.SERVING_CORE, store, run_time)
    return stored.select("run_name", *Q.RULE_RESULT_SCHEMA.fieldNames())


def empty_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suite without rules: no result rows, and nothing raises."""
    return Q.validate(_serving(spark, data_dir), Q.SERVING_EMPTY)


def expect_not_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table has at least one row."""
    return Q.validate(_serving(spark, data_dir), Q.NOT_EMPTY)


def validation_history_record(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The result store after appending a serving_core run to the stored runs."""
    use_utc(spark)
    store = new_work_dir(spark, "validation-store")
    load_store(read(spark, data_dir, "validation_runs"), store)
    record_run(spark, Q.validate(_serving(spark, data_dir), Q.SERVING_CORE), store, run_time)
    return read_store(spark, store)


def validation_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules evaluated, passed and failed, and a verdict for every stored run."""
    use_utc(spark)
    summary = Q.summarize(read(spark, data_dir, "validation_runs"))
    return summary.select("run_name", "suite", "run_time", "n_rules", "n_passed", "n_failed", "success")


def latest_rule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest result of each rule of each suite, with how many runs it failed in."""
    use_utc(spark)
    return Q.latest_rule_status(read(spark, data_dir, "validation_runs"))


_NOT_NULL = """
SELECT '{suite}' AS suite, 'expect_column_values_to_not_be_null' AS rule, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) = 0 AS success,
       CASE WHEN count(*) > 0 THEN printf('%.6f', 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)) END AS observed,
       count(*) FILTER (WHERE {c} IS NULL) AS unexpected_count
FROM serving_bars"""

QUALITY_CHECKPOINT_SERVING_SQL = f"""
SELECT '20240429-060000-checkpoint-run' AS run_name, * FROM (
SELECT 'serving_core' AS suite, 'expect_table_column_count_to_be_between' AS rule, NULL::VARCHAR AS column_name,
       true AS success, '14' AS observed, NULL::BIGINT AS unexpected_count
UNION ALL {_NOT_NULL.format(suite="serving_core", c="record_id")}
UNION ALL SELECT 'serving_core', 'expect_column_to_exist', 'volume', true, 'true', NULL
UNION ALL {_NOT_NULL.format(suite="serving_core", c="time")}
UNION ALL SELECT 'serving_core', 'expect_column_values_to_be_of_type', 'time', true, 'TimestampType', NULL)
"""

EXPECT_NOT_EMPTY_CHECK_SQL = """
SELECT 'not_empty' AS suite, 'expect_table_row_count_to_be_between' AS rule, NULL::VARCHAR AS column_name,
       count(*) >= 1 AS success, CAST(count(*) AS VARCHAR) AS observed, NULL::BIGINT AS unexpected_count
FROM serving_bars
"""

EMPTY_SUITE_RUN_SQL = """
SELECT NULL::VARCHAR AS suite, NULL::VARCHAR AS rule, NULL::VARCHAR AS column_name, NULL::BOOLEAN AS success,
       NULL::VARCHAR AS observed, NULL::BIGINT AS unexpected_count
WHERE false
"""

VALIDATION_HISTORY_RECORD_SQL = f"""
SELECT * FROM validation_runs WHERE run_name <> '20240429-060000-checkpoint-run'
UNION ALL
SELECT run_name, TIMESTAMPTZ '2024-04-29 06:00:00+00' AS run_time, suite, rule, column_name, success, observed,
       unexpected_count
FROM ({QUALITY_CHECKPOINT_SERVING_SQL})
"""

VALIDATION_RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM validation_runs)
SELECT run_name, suite, min(run_time) AS run_time,
       count(DISTINCT (rule, column_name)) AS n_rules,
       count(DISTINCT (rule, column_name)) FILTER (WHERE success) AS n_passed,
       count(DISTINCT (rule, column_name)) FILTER (WHERE NOT success) AS n_failed,
       count(DISTINCT (rule, column_name)) FILTER (WHERE NOT success) = 0 AS success
FROM r GROUP BY run_name, suite
"""

LATEST_RULE_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM validation_runs),
f AS (SELECT suite, rule, column_name, count(DISTINCT run_name) FILTER (WHERE NOT success) AS n_failed_runs
      FROM r GROUP BY suite, rule, column_name),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY suite, rule, column_name
                                                 ORDER BY run_time DESC, run_name DESC) = 1)
SELECT l.suite, l.rule, l.column_name, l.run_name, l.run_time, l.success, l.observed, l.unexpected_count,
       f.n_failed_runs
FROM l JOIN f ON l.suite = f.suite AND l.rule = f.rule AND l.column_name IS NOT DISTINCT FROM f.column_name
"""
