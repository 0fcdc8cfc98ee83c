"""Streaming ingest of the message lake and the reports kept up to date from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chanlake.functions.text import STOP_WORDS, is_stop_word, terms
from chanlake.operators import lake
from chanlake.operators.staging import stage_messages
from chanlake.sources.lake import lake_file_rows
from chanlake.sources.key_index import stored_keys
from chanlake.sources.tables import is_file, path_exists, stored

LAKE_LISTING_SCHEMA = "file_path string, scrape_date date, written_at timestamp, body string"
RAW_TABLE_SCHEMA = ("message_id bigint, channel_name string, message_date timestamp, message_text string, "
                    "has_media boolean, image_path string, views int, forwards int, raw_json string, "
                    "source_file string, source_pos int, loaded_at timestamp, landed_at timestamp, change int, load_id string")
# Landing order: of all records with one key, the table holds the first.
LANDING_ORDER = ("written_at", "source_file", "source_pos")


def parquet_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream rows of Parquet files landing in the folder `path` (or of the single file `path`)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        # The file source lists folders or globs; one file is read through a glob matching just it.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def lake_directory_stream(spark: SparkSession, root: str, json_lines: bool | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Stream '*.json' files landing anywhere under `root` as lake listing rows, whole file per row.

    The file source picks up new files in modification-time order and remembers processed files in
    the checkpoint; a file rewritten in place under the same name is not picked up again (load such
    lakes with the batch load).
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return lake_file_rows(reader.load(root), json_lines)


def lake_listing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream lake file rows (file_path, scrape_date, written_at, body) from Parquet files landing in `path`."""
    return parquet_stream(spark, path, LAKE_LISTING_SCHEMA, files_per_trigger)


class LakeIngestBatch:
    """The work of one micro-batch: load its files into a raw table that grows by changes.

    The table holds, of each message, the record that landed first, whatever batch brings it. A batch adds rows (`change`
    1). Where it brings an earlier landing of a stored message, it also withdraws the stored row by a copy with `change`
    -1, so whoever sums up changes ends with the same figures for any order of batches. `current_messages` reads the rows
    that are left, `current_report` the counts for each file.

    Each batch writes its rows to `load_id=<batch>` and its report to the same partition of the report table, both in
    overwrite mode, and compares with what other batches stored. A batch replayed after a failure therefore ends in the same
    state. If its rows were finished before, their files stay as they are: streams that follow the table would take new
    files for new changes.
    """

    def __init__(self, table_path: str, report_path: str, loaded_at):
        self.table_path = table_path
        self.report_path = report_path
        self.loaded_at = loaded_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_id = f"{batch_id:010d}"
        part = os.path.join(self.table_path, f"load_id={load_id}")
        parsed = stored(lake.parsed_rows(lake.typed_lake_files(batch)), "parsed-lake")
        if not path_exists(spark, os.path.join(part, "_SUCCESS")):
            self.changes(lake.parsed_records(parsed), load_id).write.mode("overwrite").parquet(part)
        per_file = spark.read.parquet(part).groupBy(F.col("source_file").alias("file_path")).agg(
            F.sum("change").cast("long").alias("inserted"))
        accepted = F.col("reason").isNull()
        report = (lake.parsed_files(parsed)
                  .select("file_path", F.when(accepted, "accepted").otherwise("rejected").alias("status"),
                          F.when(accepted, F.col("n_records")).otherwise(0).cast("long").alias("records"))
                  .join(per_file, "file_path", "full")  # files of earlier batches may lose rows
                  .select("file_path", "status", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                          F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted")))
        report = report.withColumn("skipped", F.col("records") - F.col("inserted"))
        report.write.mode("overwrite").parquet(os.path.join(self.report_path, f"load_id={load_id}"))

    def changes(self, records: DataFrame, load_id: str) -> DataFrame:
        """Rows that these records add to the table, and copies of the stored rows that they replace."""
        spark = records.sparkSession
        keys, place = ["message_id", "channel_name"], ["source_file", "source_pos"]
        keyed = F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
        # Keys and places decide; whole records move only once that is known.
        first = records.where(keyed).groupBy(*keys).agg(F.min(F.struct(*LANDING_ORDER)).alias("first"))
        entries = stored_keys(spark, self.table_path, records, load_id)
        if entries is None:
            wanted, replaced = first, None
        else:
            order = F.struct(F.col("landed_at").alias("written_at"), *place)
            held = entries.groupBy(*keys).agg(F.min(order).alias("held"), F.min_by("load_id", order).alias("load_id"))
            wanted = stored(first.join(held, keys, "left").where("held is null or first < held"), "earlier-landings")
            replaced = wanted.where("held is not null").select("load_id", *[F.col(f"held.{c}") for c in place])
        chosen = (records.where(keyed).join(wanted.select(*[F.col(f"first.{c}") for c in place]), place, "left_semi")
                  .unionByName(records.where(~keyed)))
        added = lake.raw_message_rows(chosen.withColumn("landed_at", F.col("written_at")), self.loaded_at, ["landed_at"]).withColumn("change", F.lit(1))
        if replaced is None or replaced.isEmpty():
            return added
        table = spark.read.schema(RAW_TABLE_SCHEMA).parquet(self.table_path).where("change = 1")
        loads = [r[0] for r in replaced.select("load_id").distinct().collect()]  # other loads' folders are not read
        withdrawn = table.where(F.col("load_id").isin(loads)).join(replaced, ["load_id", *place], "left_semi")
        return added.unionByName(withdrawn.drop("load_id").withColumn("change", F.lit(-1)))


def current_messages(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a streamed raw table without those that a later batch withdrew."""
    rows = spark.read.schema(RAW_TABLE_SCHEMA).parquet(table_path)
    withdrawn = rows.where("change < 0").select("source_file", "source_pos")
    return rows.where("change > 0").join(withdrawn, ["source_file", "source_pos"], "left_anti").drop("change", "load_id")


def current_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Per file: status, records, and how many of them the table holds now or skips."""
    return spark.read.parquet(report_path).groupBy("file_path").agg(
        F.max("status").alias("status"), *[F.sum(c).cast("long").alias(c) for c in ("records", "inserted", "skipped")])


def start_lake_ingest(listing: DataFrame, table_path: str, report_path: str, checkpoint: str, loaded_at,
                      available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of lake files into the raw message table (restartable from `checkpoint`)."""
    writer = (listing.writeStream.foreachBatch(LakeIngestBatch(table_path, report_path, loaded_at))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_table_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """Stream the changes of the raw message table: added and withdrawn rows."""
    return spark.readStream.schema(RAW_TABLE_SCHEMA).parquet(table_path)


class SnapshotWriter:
    """Overwrite a table with the full current result of a complete-mode aggregation."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


def _start_snapshot(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("complete").foreachBatch(SnapshotWriter(path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_activity_counts(raw_rows: DataFrame, as_of) -> DataFrame:
    """Per (channel, UTC day): messages and cleaned views of raw rows passing staging, less withdrawn ones. Works on streams."""
    staged = stage_messages(raw_rows.drop("load_id"), as_of)
    return staged.groupBy("channel_name", F.to_date("message_date").alias("d")).agg(
        F.sum("change").cast("long").alias("message_count"),
        F.sum(F.col("views").cast("long") * F.col("change")).alias("total_views")).where("message_count > 0")


def start_daily_activity(spark: SparkSession, table_path: str, out_path: str, checkpoint: str, as_of,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-channel daily counters of the raw table current; state lives in the checkpoint.

    There is no watermark: a message for any old day still updates its counter.
    """
    return _start_snapshot(daily_activity_counts(raw_table_stream(spark, table_path), as_of), out_path,
                           checkpoint, available_now)


def term_counts(raw_rows: DataFrame, as_of, stop_words=STOP_WORDS) -> DataFrame:
    """Mention counts per term of raw rows passing staging (trimmed text), less withdrawn ones. Works on streams."""
    staged = stage_messages(raw_rows.drop("load_id"), as_of)
    tokens = staged.where(F.col("message_text").isNotNull()).select(
        F.explode(terms(F.col("message_text"))).alias("term"), "change")
    return tokens.where(~is_stop_word(F.col("term"), stop_words)).groupBy("term").agg(
        F.sum("change").cast("long").alias("mention_count")).where("mention_count > 0")


def start_term_counts(spark: SparkSession, table_path: str, out_path: str, checkpoint: str, as_of,
                      available_now: bool = True) -> StreamingQuery:
    """Keep term mention counts of the raw table current; counts live in checkpointed state."""
    return _start_snapshot(term_counts(raw_table_stream(spark, table_path), as_of), out_path, checkpoint,
                           available_now)
