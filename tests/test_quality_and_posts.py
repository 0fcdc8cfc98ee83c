"""Each kind of data check seen failing; exported posts shaped as the collector lands them."""

import datetime as dt
from chanlake.operators import quality

AS_OF = "2026-01-01 00:00:00"


def test_every_check_kind_fails_on_bad_tables(spark):
    staged = spark.createDataFrame([(None, "c", dt.datetime(2099, 1, 1), -1)],
                                   "message_id bigint, channel_name string, message_date timestamp, views int")
    channels = spark.createDataFrame([(1, "a", "Medical"), (1, "b", "Toys"), (2, None, "Toys")],
                                     "channel_key bigint, channel_name string, channel_type string")
    dates = spark.createDataFrame([(20250101, dt.date(2025, 1, 1)), (20250101, dt.date(2025, 1, 1))],
                                  "date_key int, full_date date")
    facts = spark.createDataFrame([(1, 7, 20250102, dt.datetime(2025, 1, 2)), (2, None, None, None)],
                                  "message_id bigint, channel_key bigint, date_key int, message_date timestamp")
    dets = spark.createDataFrame([(None, "cup", None, "weird")],
                                 "message_id bigint, detected_class string, confidence_score decimal(6,4), "
                                 "image_category string")
    report = {(r.table_name, r.column_name, r.test): r.failures
              for r in quality.quality_report(staged, channels, dates, facts, dets, AS_OF).collect()}
    assert len(report) == 26
    assert report[("staged_messages", "message_id", "not_null")] == 1
    assert report[("staged_messages", "message_date", "no_future_dates")] == 1
    assert report[("staged_messages", "views", "negative_views")] == 1
    assert report[("dim_channels", "channel_key", "unique")] == 1
    assert report[("dim_channels", "channel_type", "accepted_values")] == 1
    assert report[("dim_channels", "channel_name", "not_null")] == 1
    assert report[("dim_dates", "full_date", "unique")] == 1
    assert report[("fct_messages", "channel_key", "relationships")] == 1
    assert report[("fct_messages", "date_key", "relationships")] == 1
    assert report[("fct_messages", "channel_key", "not_null")] == 1
    assert report[("fct_image_detections", "image_category", "accepted_values")] == 1
    assert report[("fct_image_detections", "confidence_score", "not_null")] == 1


SETTINGS = [("TELEGRAM_CHANNELS", " alpha, Beta ,,alpha,beta , gamma chan,\tdelta,"), ("MESSAGE_LIMIT", "2")]


def _posts(spark):
    t = dt.datetime
    # Made-up exported posts: repeats, refetches with higher counts, an unlisted channel, a shared slug.
    rows = [(1, "alpha", t(2025, 1, 1, 8), "a1", None, None, 5, 0, t(2025, 1, 1, 9)),
            (2, "alpha", t(2025, 1, 1, 9), "a2", "ph", True, 7, 1, t(2025, 1, 1, 10)),
            (2, "alpha", t(2025, 1, 1, 9), "a2 edited", "ph", True, 9, 2, t(2025, 1, 1, 20)),
            (3, "alpha", t(2025, 1, 1, 10), "a3", "ph", False, 1, 0, t(2025, 1, 1, 20)),
            (3, "alpha", t(2025, 1, 1, 10), "a3", "ph", False, 1, 0, t(2025, 1, 1, 20)),
            (1, "Beta", t(2025, 1, 1, 8), "B1", None, None, 1, 0, t(2025, 1, 1, 9)),
            (1, "beta", t(2025, 1, 1, 8), "b1", None, None, 1, 0, t(2025, 1, 1, 9)),
            (1, "zeta", t(2025, 1, 1, 8), "z1", None, None, 1, 0, t(2025, 1, 1, 9))]
    return spark.createDataFrame(rows, "post_id bigint, channel string, posted_at timestamp, text string, "
                                       "photo string, downloaded boolean, views int, forwards int, "
                                       "fetched_at timestamp")
