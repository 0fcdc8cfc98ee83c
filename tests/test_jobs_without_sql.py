"""Jobs without reference SQL, checked on the sample tables against exact or brute-force results."""

import datetime as dt
import json
import os

import duckdb
from pyspark.sql import functions as F

from chanlake.plans import common, lake_jobs, report_jobs


def _tables(root):
    return os.path.join(root, "sf0.01")


def test_approx_top_terms_within_bounds(spark, data_root):
    tables = _tables(data_root)
    facts = common.staged_messages(spark, tables)
    from chanlake.operators.reports import term_occurrences
    exact = {r.term: r.n for r in term_occurrences(facts).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.term: r.mention_count for r in report_jobs.approx_top_terms(spark, tables).collect()}
    assert len(got) == 10
    for term, count in got.items():
        assert abs(count - exact[term]) <= 0.001 * n_total
        assert exact[term] >= tenth - 0.002 * n_total
    for term, count in exact.items():
        if count > tenth + 0.002 * n_total:
            assert term in got


def test_approx_reach_within_five_percent(spark, data_root):
    tables = _tables(data_root)
    recs = lake_jobs.parse_lake_records(spark, tables).where(
        "is_valid and message_id is not null and channel_name is not null")
    exact = {r.channel_name: (r.m, r.d) for r in recs.groupBy("channel_name").agg(
        F.countDistinct("message_id").alias("m"), F.countDistinct(F.to_date("message_date")).alias("d")).collect()}
    got = lake_jobs.approx_channel_reach(spark, tables).collect()
    assert {r.channel_name for r in got} == set(exact)

    def ok(est, true):
        return abs(est - true) <= 1 if true < 20 else abs(est - true) <= 0.05 * true

    good = sum(ok(r.approx_messages, exact[r.channel_name][0]) and ok(r.approx_days, exact[r.channel_name][1])
               for r in got)
    assert good >= 0.95 * len(got)


def test_activity_report_nests_summary_and_daily_series(spark, data_root):
    tables = _tables(data_root)
    report = report_jobs.channel_activity_report(spark, tables).collect()
    summary = report_jobs.channel_summary(spark, tables).collect()
    daily = report_jobs.channel_daily_activity(spark, tables).collect()
    assert len(report) == 1 == len(summary)
    assert tuple(report[0])[:6] == tuple(summary[0])
    assert [tuple(d) for d in report[0].daily] == [tuple(d) for d in daily]
    assert sum(d.message_count for d in daily) == summary[0].total_posts
    assert report_jobs.channel_activity_report(spark, tables, channel="velapharmadaily").count() == 0


def _brute_force_load(tables):
    con = duckdb.connect()
    rows = con.sql(f"select file_path, body from read_parquet('{tables}/lake_files.parquet') "
                   "where file_path like '%.json' order by file_path").fetchall()

    def integer(v, lo, hi):
        return isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi

    def stamp(v):
        try:
            t = dt.datetime.fromisoformat(v)
        except (TypeError, ValueError):
            return None
        return t if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    seen, out = set(), []
    for path, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        doc = [doc] if isinstance(doc, dict) else doc
        if not isinstance(doc, list) or any(not isinstance(r, dict) for r in doc):
            continue
        def bad(r):
            return ((r.get("message_id") is not None and not integer(r["message_id"], -2 ** 63, 2 ** 63 - 1))
                    or any(r.get(k) is not None and not integer(r[k], -2 ** 31, 2 ** 31 - 1) for k in ("views", "forwards"))
                    or (r.get("has_media") is not None and not isinstance(r["has_media"], bool))
                    or (r.get("message_date") is not None and stamp(r["message_date"]) is None))
        if any(bad(r) for r in doc):
            continue
        for pos, r in enumerate(doc):
            key = (r.get("message_id"), r.get("channel_name"))
            if None not in key:
                if key in seen:
                    continue
                seen.add(key)
            out.append((path, pos, r.get("message_id"), r.get("channel_name"), stamp(r.get("message_date")),
                        r.get("message_text"), r.get("has_media", False), r.get("views", 0), r.get("forwards", 0)))
    return out


def test_ingest_matches_brute_force_load(spark, data_root):
    tables = _tables(data_root)
    got = lake_jobs.ingest_message_lake(spark, tables).select(
        "source_file", "source_pos", "message_id", "channel_name", "message_date", "message_text", "has_media",
        "views", "forwards", "raw_json").collect()
    expected = _brute_force_load(tables)
    assert sorted((tuple(r)[:9] for r in got), key=repr) == sorted(expected, key=repr)
    assert all(json.loads(r.raw_json)["channel_name"] == r.channel_name for r in got if r.channel_name is not None)


def test_lost_posts_are_recovered_once(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.001")
    got = lake_jobs.recover_lost_posts(spark, tables, target=tmp_dir).collect()
    posts = {}
    for p in spark.read.parquet(os.path.join(tables, "channel_posts.parquet")).orderBy(F.desc("fetched_at")).collect():
        posts[p.post_id, p.channel] = p  # the earliest fetch stays
    landed = {(r.message_id, r.channel_name) for r in lake_jobs.ingest_message_lake(spark, tables).select("message_id", "channel_name").collect()}
    assert {(r.message_id, r.channel_name) for r in got} == posts.keys() - landed and len(got) == len(posts.keys() - landed) > 0
    for r in got:
        p = posts[r.message_id, r.channel_name]
        assert (r.message_date, r.message_text, r.views, r.forwards, r.has_media) == (p.posted_at, p.text, p.views, p.forwards, p.photo is not None)
    assert lake_jobs.recover_lost_posts(spark, tables, target=tmp_dir).count() == 0
