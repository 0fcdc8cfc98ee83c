"""Pipeline pieces shared by the jobs: lake load, staging and detection rows from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import detections as det
from chanlake.operators import lake
from chanlake.operators.staging import stage_messages
from chanlake.session import use_utc
from chanlake.sources.tables import read_table, spread

# The run clock of the sample tables: staging cut-off, load time and detection load time.
# Live runs pass the current time instead.
DEFAULT_RUN_TIME = "2026-01-01 00:00:00"


def lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, tables_dir, "lake_files"))


def typed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.typed_lake_files(lake_files(spark, tables_dir))


def raw_messages(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_RUN_TIME,
                 with_json: bool = True, with_text: bool = True) -> DataFrame:
    """The raw message table a load of every lake file into an empty table produces.

    Without `with_json` the stored record text is left out before deduplication, so consumers that
    never read it (staging, marts, reports) do not carry it through the shuffle; `with_text` does the same
    for the message text.
    """
    records = lake.lake_records(typed_files(spark, tables_dir), accepted_only=True)
    keep = ["source_file", "source_pos", *lake.RECORD_COLUMNS] + (["raw_json"] if with_json else [])
    keep = [c for c in keep if with_text or c != "message_text"]
    return lake.raw_message_rows(lake.new_messages(records.select(*keep), None), loaded_at)


def staged_messages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUN_TIME,
                    loaded_at=DEFAULT_RUN_TIME, with_text: bool = True) -> DataFrame:
    """Staged messages from the lake. Its rows are the rows of the message fact table."""
    return stage_messages(raw_messages(spark, tables_dir, loaded_at, with_json=False, with_text=with_text), as_of)


def detector_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "detector_results")


def detection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw detection rows of every detector run (before the decimal cast of storage)."""
    return det.detection_rows(detector_results(spark, tables_dir))


def raw_detections(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    """The raw detection table as enrichment of every detector run stores it."""
    return det.raw_detection_rows(detection_rows(spark, tables_dir), loaded_at)
