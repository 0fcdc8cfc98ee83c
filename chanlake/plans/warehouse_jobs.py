"""Jobs that build, refresh and check the warehouse."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import marts, quality
from chanlake.operators.detections import RAW_DETECTION_COLUMNS, detection_rows, raw_detection_rows
from chanlake.operators.staging import stage_messages
from chanlake.plans.common import (DEFAULT_RUN_TIME, detector_results, lake_files, raw_detections, raw_messages,
                                   staged_messages)
from chanlake.plans.detection_jobs import export_lines, load_exports
from chanlake.plans.lake_jobs import ingest_lake
from chanlake.plans.monthly import NO_MONTH, MonthlyWarehouse
from chanlake.plans.post_jobs import land_posts
from chanlake.plans.warehouse import MART_NAMES, build_warehouse, mart_sizes, table_sizes
from chanlake.session import new_run_folder
from chanlake.sources.lake import read_lake_directory
from chanlake.sources.tables import new_build, path_exists, publish, read_runs, stored


def build_staged_messages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Valid, cleaned messages of a load of the whole lake."""
    return staged_messages(spark, tables_dir, as_of)


def build_dim_channels(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """The channel dimension of the staged messages."""
    return marts.dim_channels(staged_messages(spark, tables_dir, as_of, with_text=False))


def build_dim_dates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """The calendar dimension spanning the staged message dates."""
    return marts.dim_dates(staged_messages(spark, tables_dir, as_of, with_text=False))


def _warehouse(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME, target: str | None = None, with_detections: bool = True) -> dict:
    """Build the marts and publish them under `target` (a new folder unless given) in place of the last build."""
    build = new_build(spark, target or new_run_folder(spark, "warehouse"))
    detections = raw_detections(spark, tables_dir) if with_detections else None
    tables = build_warehouse(spark, raw_messages(spark, tables_dir, with_json=False), detections, build, as_of)
    publish(spark, build)
    return tables


def build_fct_messages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME, target: str | None = None) -> DataFrame:
    """The message fact table, published with its dimensions under `target`; returns the stored facts."""
    return _warehouse(spark, tables_dir, as_of, target, with_detections=False)["fct_messages"]


def build_fct_image_detections(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME, target: str | None = None) -> DataFrame:
    """The detection fact table, published with the other marts under `target`; returns the stored facts."""
    return _warehouse(spark, tables_dir, as_of, target)["fct_image_detections"]


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME, target: str | None = None) -> DataFrame:
    """Rebuild all four marts from one staging set, publish them under `target` and report their row counts."""
    return mart_sizes(_warehouse(spark, tables_dir, as_of, target))


def quality_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """The 26 data checks over staging and the freshly built marts."""
    t = _warehouse(spark, tables_dir, as_of)
    return quality.quality_report(t["staged_messages"], t["dim_channels"], t["dim_dates"], t["fct_messages"],
                                  t["fct_image_detections"], as_of)


def unique_violations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Repeated values in the dimensions' unique columns and in the raw message key.

    The lake is parsed once; the raw rows are stored without their texts, and all five checks start from there.
    """
    raw = stored(raw_messages(spark, tables_dir, with_json=False, with_text=False), "raw-messages")
    staged = stage_messages(raw, as_of)
    channels = marts.dim_channels(staged)
    dates = marts.dim_dates(staged)
    return quality.unique_violation_values([
        ("dim_channels.channel_key", channels, "channel_key"),
        ("dim_channels.channel_name", channels, "channel_name"),
        ("dim_dates.date_key", dates, "date_key"),
        ("dim_dates.full_date", dates, "full_date"),
        ("raw_messages.key", raw, ["message_id", "channel_name"]),
    ])


def relationship_violations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Foreign-key values of the built facts that have no parent row."""
    t = _warehouse(spark, tables_dir, as_of)
    return quality.relationship_violation_values([
        ("fct_messages.channel_key", t["fct_messages"], "channel_key", t["dim_channels"], "channel_key"),
        ("fct_messages.date_key", t["fct_messages"], "date_key", t["dim_dates"], "date_key"),
        ("fct_image_detections.message", t["fct_image_detections"], ["message_id", "channel_name"],
         t["fct_messages"], ["message_id", "channel_name"]),
    ])


def append_new_detections(spark: SparkSession, results: DataFrame, table_path: str, loaded_at, run_id: str) -> DataFrame:
    """Append raw detection rows for images the table has not seen yet (one partition per run).

    Detection rows are never deduplicated (equal boxes are legitimate); only images already stored
    are skipped, so a rerun does not duplicate them. Returns the rows this run stored.
    """
    if path_exists(spark, table_path):
        seen = read_runs(spark, table_path).where(F.col("run_id") != run_id).select("image_path").distinct()
        results = results.join(seen, "image_path", "left_anti")
    rows = raw_detection_rows(detection_rows(results), loaded_at)
    path = os.path.join(table_path, f"run_id={run_id}")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_tables(spark: SparkSession, root: str) -> dict:
    """The raw tables of the warehouse under `root`, as all runs so far have left them."""
    return {"raw_messages": read_runs(spark, os.path.join(root, "raw_messages")).drop("load_id"),
            "raw_detections": read_runs(spark, os.path.join(root, "raw_detections")).drop("run_id")}


def run_daily(spark: SparkSession, lake: DataFrame, results: DataFrame, root: str, run_id: str, as_of,
              loaded_at, raise_on_failure: bool = False) -> DataFrame:
    """The scheduled job: ingest new lake files, enrich new images, rebuild the marts, run all checks.

    Raw tables live under `root` and grow run by run; the marts are rebuilt in full and published together, so
    readers of `current_build(spark, root + "/marts")` never see marts of two builds. The tables'
    sizes, the quality report and a status file are written for the run; the marts stay published even when a check
    fails. With raise_on_failure a failing check raises after everything is written.
    """
    run_dir = os.path.join(root, "runs", run_id)
    ingest_lake(spark, lake, os.path.join(root, "raw_messages"), loaded_at, run_id, run_dir)
    append_new_detections(spark, results, os.path.join(root, "raw_detections"), loaded_at, run_id)
    raw = raw_tables(spark, root)
    build = new_build(spark, os.path.join(root, "marts"))
    t = build_warehouse(spark, raw["raw_messages"], raw["raw_detections"], build, as_of)
    publish(spark, build)
    sizes = table_sizes(raw | {name: t[name] for name in MART_NAMES})
    sizes.write.mode("overwrite").parquet(os.path.join(run_dir, "table_sizes"))
    report = quality.quality_report(t["staged_messages"], t["dim_channels"], t["dim_dates"], t["fct_messages"],
                                    t["fct_image_detections"], as_of)
    report.write.mode("overwrite").parquet(os.path.join(run_dir, "quality_report"))
    written = spark.read.parquet(os.path.join(run_dir, "quality_report"))
    failing = written.where(~F.col("passed")).count()
    status = {"run_id": run_id, "failed_checks": failing, "failed": failing > 0}
    spark.createDataFrame([(json.dumps(status),)], "value string").write.mode("overwrite").text(
        os.path.join(run_dir, "status"))
    if raise_on_failure and failing:
        raise RuntimeError(f"daily run {run_id}: {failing} data checks failed")
    return written


def daily_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """One daily run from empty raw tables over the landed lake and detector output; returns its checks."""
    root = new_run_folder(spark, "daily")
    return run_daily(spark, lake_files(spark, tables_dir), detector_results(spark, tables_dir), root, "run1",
                     as_of, as_of)


def update_warehouse(spark: SparkSession, tables_dir: str, cutoff="2025-01-01 00:00:00", as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Two daily runs on one warehouse: on what had landed before `cutoff`, then on everything.

    Returns how many rows each table had after either run, which shows what the second run added.
    """
    root = new_run_folder(spark, "warehouse")
    files, results = lake_files(spark, tables_dir), detector_results(spark, tables_dir)
    before = F.lit(cutoff).cast("timestamp")
    run_daily(spark, files.where(F.col("written_at") < before), results.where(F.col("processed_at") < before), root,
              "first", as_of, as_of)
    run_daily(spark, files, results, root, "second", as_of, as_of)
    first, second = (spark.read.parquet(os.path.join(root, "runs", run, "table_sizes")) for run in ("first", "second"))
    return first.withColumnRenamed("row_count", "rows_before").join(second.withColumnRenamed("row_count", "rows_after"),
                                                                    "table_name")


def refresh_changed_months(spark: SparkSession, tables_dir: str, cutoff="2025-01-01 00:00:00", as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Two loads into one warehouse, on what had landed before `cutoff` and then on everything, with a refresh after each.

    Returns, for each fact table and month, its rows after either refresh and whether the second one replaced the month.
    """
    root = new_run_folder(spark, "monthly")
    files, results = lake_files(spark, tables_dir), detector_results(spark, tables_dir)
    before, warehouse, states = F.lit(cutoff).cast("timestamp"), MonthlyWarehouse(spark, root), []
    for run, landed, detected in (("first", files.where(F.col("written_at") < before), results.where(F.col("processed_at") < before)),
                                  ("second", files, results)):
        ingest_lake(spark, landed, os.path.join(root, "raw_messages"), as_of, run, os.path.join(root, "runs", run))
        append_new_detections(spark, detected, os.path.join(root, "raw_detections"), as_of, run)
        states.append(warehouse.refresh(as_of)["months"])
    first, second = states
    rows = [(name, None if month == NO_MONTH else f"{month}-01", first[name].get(month, {"rows": 0})["rows"], now["rows"], first[name].get(month) != now)
            for name, months in second.items() for month, now in sorted(months.items())]
    found = spark.createDataFrame(rows, "table_name string, month string, rows_before long, rows_after long, replaced boolean")
    return found.withColumn("month", F.to_date("month"))


def search_stored_messages(spark: SparkSession, tables_dir: str, query: str = "item_code", limit: int = 20, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Load the lake into a warehouse kept by the month, then search its messages through the index of their texts."""
    root = new_run_folder(spark, "searched")
    ingest_lake(spark, lake_files(spark, tables_dir), os.path.join(root, "raw_messages"), as_of, "first", os.path.join(root, "runs", "first"))
    warehouse = MonthlyWarehouse(spark, root)
    warehouse.refresh(as_of)
    return warehouse.search_messages(query, limit)


def collect_posts_to_warehouse(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """The whole chain from exported posts: land them as lake files, load those files, build and check the marts.

    Returns the stored message facts. A message landed on several days keeps its earliest landing. A landed file that
    the load rejects is an error, as this job wrote it itself.
    """
    root = new_run_folder(spark, "collect")
    lake_dir = os.path.join(root, "telegram_messages")
    land_posts(spark, tables_dir, lake_dir)
    loaded = ingest_lake(spark, read_lake_directory(spark, lake_dir), os.path.join(root, "raw_messages"), as_of, "collect",
                         root)
    if not loaded["rejected_files"].isEmpty():
        raise RuntimeError(f"landed files were rejected; see {os.path.join(root, 'rejected_files')}")
    no_detections = spark.createDataFrame([], RAW_DETECTION_COLUMNS)
    t = build_warehouse(spark, loaded["table"], no_detections, os.path.join(root, "marts"), as_of)
    quality.quality_report(t["staged_messages"], t["dim_channels"], t["dim_dates"], t["fct_messages"],
                           t["fct_image_detections"], as_of).write.parquet(os.path.join(root, "quality_report"))
    return t["fct_messages"]


def restore_detection_history(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """The detection facts from detector runs and CSV exports together, so removed photos keep their detections.

    Both go into one raw detection table and nothing is deduplicated. An export file with a number or time that its
    column can't store loads nothing; the report on all files lies beside the table.
    """
    root = new_run_folder(spark, "history")
    table = os.path.join(root, "raw_detections")
    raw_detections(spark, tables_dir, as_of).write.parquet(table)
    exported = load_exports(spark, export_lines(spark, tables_dir), os.path.join(root, "load_report"), as_of, check_times=True)
    exported.drop("file_name", "line_no").write.mode("append").parquet(table)
    return build_warehouse(spark, raw_messages(spark, tables_dir, with_json=False), spark.read.parquet(table),
                           os.path.join(root, "marts"), as_of)["fct_image_detections"]
