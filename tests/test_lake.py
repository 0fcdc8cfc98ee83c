"""Parsing, rejecting and loading lake files; staging rules; the marts and reports on a golden lake."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from chanlake.operators import lake, marts, reports
from chanlake.operators.staging import source_rule_violations, stage_messages
from chanlake.plans.lake_jobs import ingest_lake
from tests.lake_fixture import LAKE_SCHEMA, golden_lake, lake_rows

AS_OF = "2026-01-01 00:00:00"


def _load(spark, df):
    typed = lake.typed_lake_files(df)
    inserted = lake.new_messages(lake.lake_records(typed, accepted_only=True), None)
    return typed, inserted


def test_golden_load_counts(spark):
    typed, inserted = _load(spark, golden_lake(spark))
    rejected = {r.file_path: r.reason for r in lake.rejected_files(typed).collect()}
    assert rejected == {"telegram_messages/2025-01-02/badtype.json": "bad_value",
                        "telegram_messages/2025-01-02/broken.json": "invalid_json"}
    total = [r for r in lake.load_report(typed, inserted).collect() if r.file_path is None][0]
    assert (total.records, total.inserted, total.skipped, total.rejected_files) == (10, 9, 1, 2)


def test_golden_staging_and_marts(spark):
    _, inserted = _load(spark, golden_lake(spark))
    raw = lake.raw_message_rows(inserted, AS_OF)
    staged = stage_messages(raw, AS_OF)
    rows = staged.orderBy("channel_name", "message_id").collect()
    assert len(rows) == 5
    by_key = {(r.channel_name, r.message_id): r for r in rows}
    assert by_key[("CheMed123", 1)].message_length == 46
    assert by_key[("CheMed123", 1)].views == 100
    two = by_key[("CheMed123", 2)]
    assert (two.message_text, two.message_length, two.image_path, two.has_image, two.views, two.forwards,
            two.has_media) == (None, 0, None, True, 0, 0, False)
    assert by_key[("CheMed123", 3)].message_length == 17
    assert by_key[("tikvahpharma", 1)].message_length == 19
    assert by_key[("lobelia4cosmetics", 1)].message_length == 13

    channels = marts.dim_channels(staged).orderBy("channel_key").collect()
    assert [(c.channel_key, c.channel_name, c.channel_type, c.total_posts, float(c.avg_views)) for c in channels] == [
        (1, "CheMed123", "Medical", 3, 33.33), (2, "lobelia4cosmetics", "Cosmetics", 1, 51.0),
        (3, "tikvahpharma", "Pharmaceutical", 1, 300.0)]

    dates = marts.dim_dates(staged).orderBy("full_date").collect()
    assert [d.full_date for d in dates] == [dt.date(2024, 12, 28) + dt.timedelta(days=i) for i in range(5)]
    assert [d.day_of_week for d in dates] == [6, 0, 1, 2, 3]
    assert [d.week_of_year for d in dates] == [52, 52, 1, 1, 1]
    assert [d.year for d in dates] == [2024, 2024, 2024, 2024, 2025]
    assert dates[0].day_name == "Saturday " and dates[0].month_name == "December "
    assert dates[0].date_key == 20241228 and dates[0].is_weekend and not dates[2].is_weekend

    daily = reports.channel_daily_activity(staged, "CheMed123").collect()
    assert [tuple(r) for r in daily] == [("2024-12-28", 1, 100), ("2024-12-29", 2, 0)]
    assert reports.channel_daily_activity(staged, "chemed123").count() == 0

    top = [tuple(r) for r in reports.top_terms(staged, 10).collect()]
    assert top == [("paracetamol", 3), ("vitamin", 2), ("off", 1), ("syrup", 1)]

    found = [(r.channel_name, r.message_id) for r in reports.search_messages(staged, "para_etamol", 20).collect()]
    assert found == [("tikvahpharma", 1), ("CheMed123", 1)]


def test_rejection_reasons_and_defaults(spark):
    files = {
        "2025-02-01/ok.json": [{"message_id": 1, "channel_name": "c", "message_date": "2025-01-01T10:00:00",
                                "views": None, "extra": {"k": 1}}],
        "2025-02-01/obj.json": {"message_id": 2, "channel_name": "c", "message_date": "2025-01-01T10:00:00-05:00"},
        "2025-02-01/empty.json": [],
        "2025-02-01/scalar.json": 42,
        "2025-02-01/nonobject.json": [{"message_id": 3, "channel_name": "c"}, "deleted"],
        "2025-02-01/floatid.json": [{"message_id": 1.5, "channel_name": "c"}],
        "2025-02-01/bigviews.json": [{"message_id": 4, "channel_name": "c", "views": 3000000000}],
        "2025-02-01/media.json": [{"message_id": 5, "channel_name": "c", "has_media": "yes"}],
        "2025-02-01/date.json": [{"message_id": 6, "channel_name": "c", "message_date": "yesterday"}],
        "2025-02-01/wholeid.json": [{"message_id": 7.0, "channel_name": "c", "forwards": 2}],
    }
    raw = {"2025-02-01/blank.json": "", "2025-02-01/cut.json": "[{\"message_id\": 9", "2025-02-01/x.json.tmp": "[]"}
    df = spark.createDataFrame(lake_rows(files, raw), LAKE_SCHEMA)
    typed = lake.typed_lake_files(df)
    reasons = {r.file_path.split("/")[-1]: r.reason for r in lake.rejected_files(typed).collect()}
    assert reasons == {"scalar.json": "not_object", "nonobject.json": "not_object", "floatid.json": "bad_value",
                       "bigviews.json": "bad_value", "media.json": "bad_value", "date.json": "bad_value",
                       "blank.json": "invalid_json", "cut.json": "invalid_json"}
    recs = {(r.source_file.split("/")[-1], r.source_pos): r for r in lake.lake_records(typed).collect()}
    ok = recs[("ok.json", 0)]
    assert ok.is_valid and ok.views is None and ok.forwards == 0 and ok.has_media is False
    assert json.loads(ok.raw_json)["extra"] == {"k": 1}
    assert recs[("obj.json", 0)].message_date == dt.datetime(2025, 1, 1, 15, 0)
    assert recs[("wholeid.json", 0)].message_id == 7
    bad = recs[("nonobject.json", 1)]
    assert not bad.is_valid and bad.message_id is None
    assert ("empty.json", 0) not in recs


def test_second_load_inserts_no_keyed_row(spark, tmp_dir):
    df = golden_lake(spark)
    table = os.path.join(tmp_dir, "raw")
    first = ingest_lake(spark, df, table, AS_OF, "load1", os.path.join(tmp_dir, "r1"))
    assert first["inserted"].count() == 9
    second = ingest_lake(spark, df, table, AS_OF, "load2", os.path.join(tmp_dir, "r2"))
    again = second["inserted"]
    assert again.where(F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()).count() == 0
    assert again.count() == 2
    retry = ingest_lake(spark, df, table, AS_OF, "load1", os.path.join(tmp_dir, "r3"))
    assert retry["inserted"].count() == 9
    assert retry["table"].count() == 11


def test_first_landing_wins_by_file_then_position(spark):
    files = {
        "2025-03-02/b.json": [{"message_id": 1, "channel_name": "c", "message_text": "late"}],
        "2025-03-01/a.json": [{"message_id": 1, "channel_name": "c", "message_text": "first"},
                              {"message_id": 1, "channel_name": "c", "message_text": "second"},
                              {"message_id": 1, "channel_name": "C", "message_text": "other case"}],
    }
    df = spark.createDataFrame(lake_rows(files), LAKE_SCHEMA)
    _, inserted = _load(spark, df)
    got = {(r.channel_name, r.message_text) for r in inserted.collect()}
    assert got == {("c", "first"), ("C", "other case")}


def test_source_rule_violations_lists_every_rule(spark):
    rows = [("f", 0, None, None, None, -1, -2), ("f", 1, 1, "c", dt.datetime(2099, 1, 1), 0, 0),
            ("f", 2, 2, "c", dt.datetime(2020, 1, 1), None, None)]
    raw = spark.createDataFrame(rows, "source_file string, source_pos int, message_id bigint, channel_name string, "
                                      "message_date timestamp, views int, forwards int")
    got = {r.source_pos: r.rules for r in source_rule_violations(raw, AS_OF).collect()}
    assert got == {0: ["message_id_null", "channel_name_null", "message_date_null", "negative_views",
                       "negative_forwards"], 1: ["future_date"]}
