"""Loads and reports that are run again: replayed batches, a second load of one table, and what is read and shuffled."""

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from chanlake.operators import lake, reports
from chanlake.operators.staging import stage_messages
from chanlake.plans import lake_jobs, warehouse_jobs
from chanlake.sources.key_index import stored_keys
from chanlake.sources.tables import current_build, new_build, publish
from chanlake.streaming import ingest as S
from tests.lake_fixture import LAKE_SCHEMA, golden_lake

AS_OF = "2026-01-01 00:00:00"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _raw(spark, with_text=True):
    records = lake.lake_records(lake.typed_lake_files(golden_lake(spark)), accepted_only=True)
    columns = [c for c in ("source_file", "source_pos", *lake.RECORD_COLUMNS) if with_text or c != "message_text"]
    return lake.raw_message_rows(lake.new_messages(records.select(*columns), None), AS_OF)


def test_replayed_batch_is_not_counted_twice(spark, tmp_dir):
    table, report, out, ckpt = (os.path.join(tmp_dir, n) for n in ("raw", "report", "activity", "ckpt"))
    batch = S.LakeIngestBatch(table, report, AS_OF)
    counts = []
    for _ in range(2):
        batch(golden_lake(spark), 0)
        S.start_daily_activity(spark, table, out, ckpt, AS_OF).awaitTermination()
        counts.append(sorted(map(tuple, spark.read.parquet(out).collect())))
    assert counts[0] and counts[0] == counts[1]


def test_second_load_into_one_table_adds_no_keyed_row(spark, tmp_dir):
    golden_lake(spark).write.parquet(os.path.join(tmp_dir, "lake_files.parquet"))
    target = os.path.join(tmp_dir, "warehouse")
    first, second = (lake_jobs.ingest_message_lake(spark, tmp_dir, target=target).collect() for _ in range(2))
    keyed = [[r for r in rows if r.message_id is not None] for rows in (first, second)]
    assert keyed[0] and len(keyed[0]) == len(keyed[1])


def test_load_reads_only_buckets_of_its_own_keys(spark, tmp_dir):
    # Made-up lake files for the test: one with many channels, then a small one.
    body = lambda ids, name: json.dumps([{"message_id": i, "channel_name": name.format(i)} for i in ids])
    files = lambda path, text: spark.createDataFrame([(path, None, dt.datetime(2025, 1, 1), text)], LAKE_SCHEMA)
    table = os.path.join(tmp_dir, "raw_messages")
    lake_jobs.ingest_lake(spark, files("a.json", body(range(3000), "channel {}")), table, AS_OF, "first", f"{tmp_dir}/1")
    small = files("b.json", body([7, 8, 9, 10_000], "channel 7"))
    keys = stored_keys(spark, table, lake.lake_records(lake.typed_lake_files(small)), "second")
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ IN \(\d+,\d+\)", plan)
    assert 1 <= keys.select(F.input_file_name()).distinct().count() <= 2 and keys.count() < 60
    out = lake_jobs.ingest_lake(spark, small, table, AS_OF, "second", f"{tmp_dir}/2")
    assert sorted(r.message_id for r in out["inserted"].collect()) == [8, 9, 10_000] and out["table"].count() == 3003
    # A run that is repeated with more files after a later one has begun is indexed again.
    third = lake_jobs.ingest_lake(spark, small, table, AS_OF, "third", f"{tmp_dir}/3")
    assert third["inserted"].count() == 0
    more = files("c.json", body([20_000], "channel 7"))
    lake_jobs.ingest_lake(spark, small.union(more), table, AS_OF, "second", f"{tmp_dir}/2")
    assert lake_jobs.ingest_lake(spark, more, table, AS_OF, "fourth", f"{tmp_dir}/4")["inserted"].count() == 0


def test_channel_filter_comes_before_deduplication_and_no_text_is_read(spark):
    plan = _plan(reports.channel_daily_activity(stage_messages(_raw(spark, with_text=False), AS_OF), "CheMed123"))
    below = plan[plan.index("min_by"):]
    assert re.search(r"Filter.*CheMed123", below) and not re.search(r"Filter.*CheMed123", plan[:plan.index("min_by")])
    assert "message_text" not in plan[:plan.index("min_by")]


def test_newest_version_stays_whatever_the_order_of_loads(spark, tmp_dir):
    files = golden_lake(spark)
    late = F.col("scrape_date") == "2025-01-02"
    results = []
    for name, loads in (("forward", [~late, late]), ("backward", [late, ~late, late])):
        for chosen in loads:
            table = lake_jobs.store_newest_versions(spark, files.where(chosen), os.path.join(tmp_dir, name))
        results.append(sorted(map(tuple, table.collect())))
    assert results[0] == results[1]
    edited = next(r for r in results[0] if r[:2] == (1, "CheMed123"))
    assert edited[3:8] == ("edited", False, None, 999, 0)  # nothing is filled in from the older landing


def test_readers_find_only_published_builds(spark, tmp_dir):
    assert current_build(spark, tmp_dir) is None
    first = new_build(spark, tmp_dir)
    publish(spark, first)
    second = new_build(spark, tmp_dir)
    spark.range(1).write.parquet(os.path.join(second, "part"))
    assert os.path.basename(current_build(spark, tmp_dir)) == os.path.basename(first)
    publish(spark, second)
    assert os.path.basename(current_build(spark, tmp_dir)) == os.path.basename(second)


def test_second_daily_run_adds_only_what_is_new(spark, tmp_dir):
    golden_lake(spark).write.parquet(os.path.join(tmp_dir, "lake_files.parquet"))
    # Made-up detector runs: one photo before the cutoff and again after it, another one only after it.
    rows = [(f"data/raw/images/CheMed123/{i}.jpg", dt.datetime(2025, 1, day), [], None) for i, day in ((1, 1), (1, 3), (2, 3))]
    spark.createDataFrame(rows, "image_path string, processed_at timestamp, boxes array<struct<class_id:int,class_name:string,"
                                "confidence:double>>, error string").write.parquet(os.path.join(tmp_dir, "detector_results.parquet"))
    sizes = {r.table_name: (r.rows_before, r.rows_after)
             for r in warehouse_jobs.update_warehouse(spark, tmp_dir, cutoff="2025-01-02 00:00:00", as_of=AS_OF).collect()}
    # Two records without an id are stored again, and one new message; of the photos, only the unseen one.
    assert sizes["raw_messages"] == (8, 11) and sizes["raw_detections"] == (1, 2)
    assert sizes["fct_messages"] == (4, 5) and sizes["dim_channels"] == (2, 3)
