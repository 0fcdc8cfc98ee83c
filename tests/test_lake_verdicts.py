"""Which bodies and dates a lake load accepts. All bodies are made up for the test."""

import pytest
from pyspark.sql import functions as F

from chanlake.operators.lake import iso_timestamp, lake_records, typed_lake_files
from chanlake.plans import lake_jobs

BODIES = {
    '[{"message_id": 1}]': None, ' {"message_id": 1} ': None, "[]": None, '[{"message_id": 1, "message_id": 2}]': None,
    '[{"message_id": 1}] xyz': "invalid_json", '[{"message_id": 1}][{"message_id": 2}]': "invalid_json",
    '[{"message_id": 1}],[{"message_id": 2}]': "invalid_json", '{"message_id": 1},{"message_id": 2}': "invalid_json",
    '{"message_id": 1} xyz': "invalid_json", '[{"message_id": 1},': "invalid_json", "": "invalid_json", "5": "not_object",
    "[5]": "not_object", '[{"message_date": "12:30"}]': "bad_value", '[{"message_date": "2025-01-01 10:00:00 Europe/Paris"}]': "bad_value",
    "[{'message_id': 1}]": "invalid_json", '[{"views": NaN}]': "invalid_json", '[{"message_date": "2025-01-01T10:00Z"}]': None,
}


def test_verdict_of_each_body(spark):
    rows = [(f"{i}.json", None, None, body) for i, body in enumerate(BODIES)]
    files = spark.createDataFrame(rows, "file_path string, scrape_date date, written_at timestamp, body string")
    typed = typed_lake_files(files)
    got = {r.file_path: r.reason for r in typed.collect()}
    assert {body: got[f"{i}.json"] for i, body in enumerate(BODIES)} == BODIES
    assert lake_records(typed, accepted_only=True).count() == 4


@pytest.mark.parametrize("text", ["20250101T100000Z", "2025-01-01T13:00:00+0300", "2025-01-01 10:00", "2025-01-01T10:00:00.000Z",
                                  "2025-01-01T10:00Z", "2025-01-01T13:00+03:00", "2025-01-01T13:00+0300", "2025-01-01T07-03", "20250101T1000Z", "2025-01-01T10",
                                  "2025-01-01T10:00:00,000", "2025-01-01T15:30:00+05:30"])
def test_iso_forms(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(iso_timestamp(F.col("t")).cast("string")).first()[0]
    assert got == "2025-01-01 10:00:00"


def test_run_labels_of_different_kinds(spark, tmp_dir):
    files = spark.createDataFrame([("a.json", None, None, '[{"message_id": 1, "channel_name": "c"}]')],
                                  "file_path string, scrape_date date, written_at timestamp, body string")
    for label, new in (("2025-06-27", 1), ("backfill", 0), ("7", 0)):
        out = lake_jobs.ingest_lake(spark, files, f"{tmp_dir}/raw", "2025-06-27 00:00:00", label, f"{tmp_dir}/{label}")
        assert out["inserted"].count() == new and out["table"].count() == 1
