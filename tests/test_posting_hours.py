import datetime as dt

from chanlake.operators.reports import channel_posting_hours


def test_hours_of_all_days_together(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, 59)
    rows = [("A", at(1, 0), 10), ("A", at(2, 0), 5), ("A", at(1, 23), 0), ("a", at(1, 0), 7)]
    facts = spark.createDataFrame(rows, "channel_name string, message_date timestamp, views int")
    got = sorted((r.channel_name, r.messages, r.avg_views) for r in channel_posting_hours(facts).collect())
    assert got == [("A", 1, 0.0), ("A", 2, 7.5), ("a", 1, 7.0)]
