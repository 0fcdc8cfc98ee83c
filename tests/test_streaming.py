"""Streaming ingest over several micro-batches and a restart, against the batch load of the same files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chanlake.operators import lake, reports
from chanlake.operators.staging import stage_messages
from chanlake.streaming import ingest as S
from tests.lake_fixture import GOLDEN, LAKE_SCHEMA, TRUNCATED, lake_rows

AS_OF = "2026-01-01 00:00:00"
COLUMNS = ["message_id", "channel_name", "message_date", "message_text", "views", "source_file", "source_pos"]


def _land(spark, rows, folder, name):
    """Land one listing file in the folder (written aside, then moved in whole, as a landing service does)."""
    import glob
    import shutil
    aside = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, LAKE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(aside)
    part = glob.glob(os.path.join(aside, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(part, os.path.join(folder, f"{name}.parquet"))


def _run_ingest(spark, landing, table, report, ckpt):
    query = S.start_lake_ingest(S.lake_listing_stream(spark, landing, files_per_trigger=1), table, report, ckpt,
                                AS_OF)
    query.awaitTermination()
    return query


def _batch_reference(spark, rows):
    typed = lake.typed_lake_files(spark.createDataFrame(rows, LAKE_SCHEMA))
    inserted = lake.new_messages(lake.lake_records(typed, accepted_only=True), None, S.LANDING_ORDER)
    return lake.raw_message_rows(inserted, AS_OF)


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=repr)


def test_stream_equals_batch_across_batches_and_restart(spark, tmp_dir):
    rows = lake_rows(GOLDEN, TRUNCATED)
    # A later-written copy of message 1 of CheMed123 in a file sorting first: written order must win.
    early_name = [(f"telegram_messages/2025-01-03/aaa.json", dt.date(2025, 1, 3), dt.datetime(2025, 1, 3, 6),
                   '[{"message_id": 1, "channel_name": "CheMed123", "message_date": "2024-12-28T09:00:00Z",'
                   ' "message_text": "later"}]')]
    rows = sorted(rows + early_name, key=lambda r: r[2])
    landing = os.path.join(tmp_dir, "landing")
    table, report, ckpt = (os.path.join(tmp_dir, n) for n in ("raw", "report", "ckpt"))
    first, second = rows[:3], rows[3:]
    for i, chunk in enumerate([first[:2], first[2:]]):
        _land(spark, chunk, landing, f"part{i}")
    _run_ingest(spark, landing, table, report, ckpt)
    assert spark.read.parquet(table).count() > 0
    for i, r in enumerate(second):
        _land(spark, [r], landing, f"later{i:02d}")
    _run_ingest(spark, landing, table, report, ckpt)
    stored = spark.read.schema(S.RAW_TABLE_SCHEMA).parquet(table)
    assert _rows(stored) == _rows(_batch_reference(spark, rows))
    assert stored.where(F.col("message_text") == "later").count() == 0
    statuses = {r.file_path: (r.status, r.records, r.inserted, r.skipped)
                for r in spark.read.parquet(report).collect()}
    assert statuses["telegram_messages/2025-01-03/aaa.json"] == ("accepted", 1, 0, 1)
    assert statuses["telegram_messages/2025-01-02/broken.json"][0] == "rejected"
    assert len(statuses) == len(rows)

    _run_ingest(spark, landing, table, report, ckpt)
    assert _rows(spark.read.schema(S.RAW_TABLE_SCHEMA).parquet(table)) == _rows(stored)

    activity_out = os.path.join(tmp_dir, "activity")
    S.start_daily_activity(spark, table, activity_out, os.path.join(tmp_dir, "ckpt-activity"), AS_OF).awaitTermination()
    got = sorted((r.channel_name, str(r.d), r.message_count, r.total_views)
                 for r in spark.read.parquet(activity_out).collect())
    staged = stage_messages(stored.drop("load_id"), AS_OF)
    expected = sorted(tuple(r) for r in reports.channel_daily_activity_all(staged).collect())
    assert got == expected

    terms_out = os.path.join(tmp_dir, "terms")
    S.start_term_counts(spark, table, terms_out, os.path.join(tmp_dir, "ckpt-terms"), AS_OF).awaitTermination()
    top = spark.read.parquet(terms_out).orderBy(F.col("mention_count").desc(), "term").limit(10)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_terms(staged, 10).collect()]


def test_any_order_of_batches_gives_one_table_and_one_set_of_reports(spark, tmp_dir):
    rows = lake_rows(GOLDEN, TRUNCATED)
    results = []
    for name, batches in (("forward", [rows[:1], rows[1:3], rows[3:]]), ("backward", [rows[4:], rows[2:4], rows[:2]]), ("at once", [rows])):
        table, report, activity, counts, *ckpts = (os.path.join(tmp_dir, name, x) for x in ("raw", "report", "activity", "terms", "c1", "c2"))
        ingest = S.LakeIngestBatch(table, report, AS_OF)
        for i, batch in enumerate(batches):
            ingest(spark.createDataFrame(batch, LAKE_SCHEMA), i)
            if i in (0, len(batches) - 1):  # the running reports see rows before and after they are withdrawn
                S.start_daily_activity(spark, table, activity, ckpts[0], AS_OF).awaitTermination()
                S.start_term_counts(spark, table, counts, ckpts[1], AS_OF).awaitTermination()
        results.append([_rows(S.current_messages(spark, table)), *(sorted(map(repr, df.collect())) for df in (
            S.current_report(spark, report), spark.read.parquet(activity), spark.read.parquet(counts)))])
    assert results[0] == results[1] == results[2]
    assert results[0][0] == _rows(_batch_reference(spark, rows)) and results[0][2]
