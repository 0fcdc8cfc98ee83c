"""Jobs over the landed message lake: parse, reject, load, and lake monitoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import lake
from chanlake.operators.posts import first_fetches
from chanlake.operators.staging import source_rule_violations as rule_violations
from chanlake.plans.common import DEFAULT_RUN_TIME, lake_files, raw_messages, typed_files
from chanlake.session import new_run_folder
from chanlake.sources.key_index import index_load, index_path, stored_keys
from chanlake.sources.tables import current_build, finished_parts, new_build, publish, read_runs, read_table, stored


def parse_lake_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every parseable '.json' lake file, before validation and deduplication."""
    recs = lake.lake_records(typed_files(spark, tables_dir), accepted_only=False)
    return recs.select("source_file", "source_pos", *lake.RECORD_COLUMNS, "is_valid")


def rejected_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake files a load rejects whole, with the first reason that applies."""
    return lake.rejected_files(typed_files(spark, tables_dir))


def lake_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file and total counts of a load of every lake file into an empty table."""
    rows = lake.parsed_rows(typed_files(spark, tables_dir))
    parsed = stored(rows.select("source_file", "source_pos", "n_records", "reason", "message_id", "channel_name"), "parsed-lake")
    return lake.load_report(lake.parsed_files(parsed), lake.new_messages(lake.parsed_records(parsed), None))


def ingest_lake(spark: SparkSession, lake_files: DataFrame, table_path: str, loaded_at, run_id: str,
                run_dir: str) -> dict:
    """Load lake files into the raw message table at `table_path` (Parquet, one partition per load).

    Stored rows win over incoming ones and each new key is inserted once, so a second load of the
    same files inserts no keyed row. Of the keys stored before, only the buckets that the incoming ones fall in are read. The run's rows go to their own `load_id` partition, written in
    overwrite mode, so retrying a failed run replaces its partial output instead of duplicating it.
    Rejected files and the load report are written beside the run. Bodies are parsed once, into the shared folder.
    Returns the written DataFrames, read back.
    """
    parsed = stored(lake.parsed_rows(lake.typed_lake_files(lake_files)), "parsed-lake")
    records = lake.parsed_records(parsed)
    inserted = lake.new_messages(records, stored_keys(spark, table_path, records, run_id))
    rows = lake.raw_message_rows(inserted, loaded_at)
    rows.write.mode("overwrite").parquet(os.path.join(table_path, f"load_id={run_id}"))
    if f"load_id={run_id}" in finished_parts(spark, index_path(table_path)):  # of this run's first try
        index_load(spark, table_path, f"load_id={run_id}")
    written = spark.read.parquet(os.path.join(table_path, f"load_id={run_id}"))
    files = lake.parsed_files(parsed)
    lake.rejected_files(files).write.mode("overwrite").parquet(os.path.join(run_dir, "rejected_files"))
    lake.load_report(files, written).write.mode("overwrite").parquet(os.path.join(run_dir, "load_report"))
    return {
        "table": read_runs(spark, table_path).drop("load_id"),
        "inserted": written,
        "rejected_files": spark.read.parquet(os.path.join(run_dir, "rejected_files")),
        "load_report": spark.read.parquet(os.path.join(run_dir, "load_report")),
    }


def ingest_message_lake(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_RUN_TIME,
                        target: str | None = None) -> DataFrame:
    """Load every landed lake file into the raw message table; return the stored rows.

    The table lies under `target` and keeps what earlier loads stored; without a target it is a new one.
    """
    run_dir = new_run_folder(spark, "ingest")
    out = ingest_lake(spark, lake_files(spark, tables_dir), os.path.join(target or run_dir, "raw_messages"),
                      loaded_at, os.path.basename(run_dir), run_dir)
    return out["table"].select(*lake.RAW_MESSAGE_COLUMNS)


def append_lost_posts(spark: SparkSession, posts: DataFrame, table_path: str, loaded_at, run_id: str) -> DataFrame:
    """Append to the raw message table the exported posts that it lacks, as their first fetch had them; returns these rows.

    They have no source file. Later loads of the lake treat them like any stored message, and a second run adds nothing.
    """
    records = first_fetches(posts)
    known = stored_keys(spark, table_path, records, run_id)
    if known is not None:
        records = records.join(known.select("message_id", "channel_name"), ["message_id", "channel_name"], "left_anti")
    rows = records.select("*", F.to_json(F.struct(*lake.RECORD_COLUMNS)).alias("raw_json"), F.lit(None).cast("string").alias("source_file"),
                          F.lit(None).cast("int").alias("source_pos"))
    path = os.path.join(table_path, f"load_id={run_id}")
    lake.raw_message_rows(rows, loaded_at).write.mode("overwrite").parquet(path)
    if f"load_id={run_id}" in finished_parts(spark, index_path(table_path)):
        index_load(spark, table_path, f"load_id={run_id}")
    return spark.read.parquet(path)


def recover_lost_posts(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_RUN_TIME, target: str | None = None) -> DataFrame:
    """Load the lake, then insert exported posts that never got through it: their file was rejected, replaced or never written.

    Returns the recovered messages. The table lies under `target` and keeps what earlier loads stored.
    """
    run_dir = new_run_folder(spark, "recover")
    table, run = os.path.join(target or run_dir, "raw_messages"), os.path.basename(run_dir)
    ingest_lake(spark, lake_files(spark, tables_dir), table, loaded_at, run, run_dir)
    rows = append_lost_posts(spark, read_table(spark, tables_dir, "channel_posts"), table, loaded_at, f"{run}-posts")
    return rows.select(*lake.RECORD_COLUMNS, "loaded_at")


def store_newest_versions(spark: SparkSession, lake_files: DataFrame, root: str) -> DataFrame:
    """Bring the table of newest message versions under `root` up to date with some lake files; returns it.

    A stored row gives way only to a record that landed later, so the order of loads and repeated loads change
    nothing. Each load publishes a new build of the table in one step.
    """
    records = lake.lake_records(lake.typed_lake_files(lake_files), accepted_only=True)
    versions = records.withColumnRenamed("written_at", "landed_at").select(*lake.VERSION_COLUMNS)
    stored_build = current_build(spark, root)
    if stored_build:
        versions = versions.unionByName(spark.read.parquet(stored_build))
    build = new_build(spark, root)
    lake.newest_versions(versions).write.parquet(build)
    publish(spark, build)
    return spark.read.parquet(build)


def update_stored_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every message of the lake as its newest landed version has it, with current view counts and edited text.

    The table lies under `target` and keeps what earlier loads stored; without a target it is a new one.
    """
    root = os.path.join(target or new_run_folder(spark, "versions"), "newest_messages")
    return store_newest_versions(spark, lake_files(spark, tables_dir), root)


def source_rule_violations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Raw message rows that staging drops or repairs, naming every broken rule."""
    return rule_violations(raw_messages(spark, tables_dir, with_json=False, with_text=False), as_of)


def _valid_keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = lake.lake_records(typed_files(spark, tables_dir), accepted_only=False)
    return recs.where(F.col("is_valid") & F.col("message_id").isNotNull() & F.col("channel_name").isNotNull())


def lake_message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed more than once, with how often and whether text or views changed.

    Distinct counts multiply rows, so texts are counted by their digests.
    """
    recs = _valid_keyed_records(spark, tables_dir)
    out = recs.groupBy("message_id", "channel_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct(F.sha2("message_text", 256)).alias("text_versions"),
        F.min("views").alias("min_views"),
        F.max("views").alias("max_views"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"))
    return out.where(F.col("landings") >= 2)


def approx_channel_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per channel: exact landings and HyperLogLog estimates of distinct messages and active days.

    A relative standard deviation of 2% puts the 5% error bound at 2.5 standard deviations while
    keeping each sketch at 4,096 registers per group and task.
    """
    recs = _valid_keyed_records(spark, tables_dir)
    return recs.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.approx_count_distinct("message_id", rsd).alias("approx_messages"),
        F.approx_count_distinct(F.to_date("message_date"), rsd).alias("approx_days"))


def lake_daily_landing_stats(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per scrape day: files, rejected files, records, records landed late and files written late.

    One pass: each file yields its accepted records, or a single empty row when it is rejected or
    has none, so every file has exactly one first row to count; then one partial aggregation per day.
    """
    typed = typed_files(spark, tables_dir)
    rows = typed.select(
        "file_path", "scrape_date", "written_at", "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("elements"))).alias("pos", "r"))
    rows = rows.select("scrape_date", "written_at", "reason", "pos",
                       lake.typed_record_columns(F.col("r"))[2].alias("message_date"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    is_record = F.col("pos").isNotNull()
    late = is_record & F.col("message_date").isNotNull() & (
        F.datediff(F.col("scrape_date"), F.to_date("message_date")) > late_days)
    return rows.groupBy("scrape_date").agg(
        F.count_if(first).alias("files"),
        F.count_if(first & F.col("reason").isNotNull()).alias("rejected_files"),
        F.count_if(is_record).alias("records"),
        F.count_if(late).alias("late_records"),
        F.count_if(first & (F.to_date("written_at") > F.col("scrape_date"))).alias("late_written_files"))
