"""Monthly refreshes against full builds from the same raw tables."""

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

from chanlake.operators import reports
from chanlake.plans import warehouse_jobs
from chanlake.plans.lake_jobs import ingest_lake

AS_OF = "2026-01-01 00:00:00"


def _file(name, *posts):
    """A lake file made up for the test, from (id, channel, date, views)."""
    body = [{"message_id": i, "channel_name": c, "message_date": d, "message_text": f"text {i}", "views": v} for i, c, d, v in posts]
    return name, None, dt.datetime(2025, 1, 1), json.dumps(body)


def _by_month(df, time):
    out = defaultdict(list)
    for r in df.collect():
        out[f"{r[time]:%Y-%m}" if r[time] else "none"].append(repr(tuple(r)))
    return {m: sorted(rows) for m, rows in out.items()}


def test_merged_summaries_of_many_loads(spark):
    # Made-up texts: few common terms among very many rare ones, more than a sketch tracks.
    rng, word = random.Random(6), lambda kind, i: kind + "".join(chr(97 + int(d)) for d in str(i))  # terms are letters only
    loads = [[(" ".join(word("common", int(rng.paretovariate(0.8))) if rng.random() < 0.5 else word("rare", rng.randrange(10**6)) for _ in range(40)),) for _ in range(500)]
             for _ in range(4)]
    frame = lambda rows: spark.createDataFrame(rows, "message_text string")
    sketches = [reports.term_sketch(frame(rows)) for rows in loads]
    merged = reports.merged_term_sketches(sketches[0].union(sketches[1]).union(sketches[2]).union(sketches[3]))
    exact = Counter(x for rows in loads for (text,) in rows for x in text.split())
    n, tenth = sum(exact.values()), exact.most_common(10)[-1][1]
    got = {r.term: r.mention_count for r in reports.top_terms_of_sketch(merged, 10).collect()}
    assert len(got) == 10 and all(abs(exact[t] - c) <= 0.001 * n and exact[t] >= tenth - 0.002 * n for t, c in got.items())
    assert {t for t, c in exact.items() if c > tenth + 0.002 * n} <= set(got)

    ids = [0, 1, -1, -32768, 32768, 32769, None, 2**40, 1]
    days = [spark.createDataFrame([("a", "x", i) for i in ids[k::2]] + [(None, "y", None)], "channel_name string, image_category string, message_id long") for k in (0, 1)]
    merged = reports.merged_category_bitmaps(reports.category_bitmaps(days[0]).union(reports.category_bitmaps(days[1])))
    assert set(map(tuple, reports.category_counts_of_bitmaps(merged).collect())) == {("a", "x", 7), (None, "y", 0)}


def test_second_refresh_of_the_same_tables(spark, data_root):
    got = warehouse_jobs.refresh_changed_months(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r.table_name for r in got} == {"fct_messages", "fct_image_detections"} and any(r.replaced for r in got)
    assert all(r.replaced for r in got if r.rows_before != r.rows_after) and all(r.rows_after >= r.rows_before for r in got)
