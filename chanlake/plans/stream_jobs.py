"""Streaming jobs: the lake ingested as a stream of landed files, and reports kept current from it.

Each job runs its streams with an available-now trigger (process everything landed, then stop) and
returns the resulting table. Run the same functions in `streaming.ingest` with a processing-time
trigger for a continuously running service; the checkpoints make restarts resume where they left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.joins import join_dimension
from chanlake.functions.paths import is_detector_image
from chanlake.operators import detections as det
from chanlake.operators.inference import container_check_factory, detect_objects as run_detector
from chanlake.plans.common import DEFAULT_RUN_TIME
from chanlake.session import new_run_folder, use_utc
from chanlake.sources.tables import path_exists, read_runs
from chanlake.streaming import ingest as S

IMAGE_LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _ingest(spark: SparkSession, tables_dir: str, run_dir: str, loaded_at=DEFAULT_RUN_TIME) -> dict:
    use_utc(spark)
    paths = {k: os.path.join(run_dir, k) for k in ("raw_messages", "load_report", "checkpoints")}
    listing = S.lake_listing_stream(spark, os.path.join(tables_dir, "lake_files.parquet"))
    query = S.start_lake_ingest(listing, paths["raw_messages"], paths["load_report"],
                                os.path.join(paths["checkpoints"], "ingest"), loaded_at)
    query.awaitTermination()
    return paths


def stream_ingest_message_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the lake as a file stream; returns the raw message table it built."""
    paths = _ingest(spark, tables_dir, new_run_folder(spark, "stream-ingest"))
    return S.current_messages(spark, paths["raw_messages"]).select(
        "message_id", "channel_name", "message_date", "message_text", "has_media", "image_path", "views",
        "forwards", "source_file", "source_pos")


def stream_lake_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file load counts written by each micro-batch of the streaming ingest."""
    paths = _ingest(spark, tables_dir, new_run_folder(spark, "stream-report"))
    return S.current_report(spark, paths["load_report"]).select("file_path", "status", "records", "inserted", "skipped")


def stream_channel_daily_activity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Daily posts and views per channel, kept current by a streaming aggregation over ingested rows."""
    run_dir = new_run_folder(spark, "stream-activity")
    paths = _ingest(spark, tables_dir, run_dir)
    out = os.path.join(run_dir, "daily_activity")
    S.start_daily_activity(spark, paths["raw_messages"], out, os.path.join(paths["checkpoints"], "activity"),
                           as_of).awaitTermination()
    return spark.read.parquet(out).select("channel_name", F.date_format("d", "yyyy-MM-dd").alias("date"),
                                          "message_count", "total_views")


def stream_top_terms(spark: SparkSession, tables_dir: str, limit: int = 10, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """Current top terms from term counts maintained in streaming state."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be in [1, 100]")
    run_dir = new_run_folder(spark, "stream-terms")
    paths = _ingest(spark, tables_dir, run_dir)
    out = os.path.join(run_dir, "term_counts")
    S.start_term_counts(spark, paths["raw_messages"], out, os.path.join(paths["checkpoints"], "terms"),
                        as_of).awaitTermination()
    return spark.read.parquet(out).orderBy(F.col("mention_count").desc(), F.col("term").asc()).limit(limit)


class EnrichBatch:
    """One micro-batch of newly stored photos: detect, flatten and append rows for unseen images."""

    def __init__(self, table_path: str, detector_factory, loaded_at):
        self.table_path = table_path
        self.detector_factory = detector_factory
        self.loaded_at = loaded_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_id = f"{batch_id:010d}"
        images = batch.where(is_detector_image(F.col("path"))).select(F.col("path").alias("image_path"), "content")
        if self.detector_factory is container_check_factory:
            images = images.limit(0)  # no model has seen them, so none may count as processed
        if path_exists(spark, self.table_path):
            seen = (read_runs(spark, self.table_path).where(F.col("run_id") != run_id)
                    .select("image_path").distinct())
            # Only paths are compared; the photos of this batch aren't moved for the few that were seen before.
            again = seen.join(images.select("image_path"), "image_path", "left_semi")
            images = join_dimension(images, again, "image_path", "left_anti")
        results = run_detector(images, self.detector_factory)
        rows = det.raw_detection_rows(det.detection_rows(results), self.loaded_at)
        rows.write.mode("overwrite").parquet(os.path.join(self.table_path, f"run_id={run_id}"))


def stream_enrich_images(spark: SparkSession, tables_dir: str, detector_factory=container_check_factory,
                         loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    """Detect objects in stored photos as they arrive and append their detection rows; returns the table."""
    use_utc(spark)
    run_dir = new_run_folder(spark, "stream-enrich")
    table = os.path.join(run_dir, "raw_detections")
    listing = S.parquet_stream(spark, os.path.join(tables_dir, "image_files.parquet"), IMAGE_LISTING_SCHEMA)
    query = (listing.writeStream.foreachBatch(EnrichBatch(table, detector_factory, loaded_at))
             .option("checkpointLocation", os.path.join(run_dir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table).drop("run_id")
