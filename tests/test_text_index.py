"""Searches through the index of message texts against plain searches of all messages."""

import os

import pytest
from chanlake.plans import report_jobs, warehouse_jobs
from chanlake.plans.lake_jobs import ingest_lake
from chanlake.sources import text_index


def test_needed_strings():
    assert text_index.needed_strings("ItEm_cod") == ["", "cod", "ite", "tem"]
    assert text_index.needed_strings("ab%cd") == [""]
    assert text_index.needed_strings(r"a\%b\_c\\d") == ["", "%b_", "_c\\", "a%b", "b_c", "c\\d"]


def test_strings_of_odd_texts(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(9000)) + "\nÉ😀x"
    rows = spark.createDataFrame([("a", long), ("b", None), ("c", ""), ("c", "xy"), ("d", "abc"), ("d", "ABCD")], "file string, text string")
    got = {}
    for r in text_index.text_strings(rows, "text", ["file"]).collect():
        got.setdefault(r.file, []).append(r.string)
    low = long.lower()
    assert {low[i:i + 3] for i in range(len(low) - 2)} | {""} <= set(got["a"])
    assert len(set(got["a"])) == len(got["a"])
    assert (got["b"], got["c"], sorted(got["d"])) == ([""], [""], ["", "abc", "bcd"])


@pytest.mark.parametrize("scale, query", [("sf0.001", "vitamin c"), ("odd", "item_code")])
def test_search_job_equals_search_of_the_lake(spark, data_root, scale, query):
    tables = os.path.join(data_root, scale)
    assert warehouse_jobs.search_stored_messages(spark, tables, query).collect() == report_jobs.search_messages(spark, tables, query).collect()
