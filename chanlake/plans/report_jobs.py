"""Report jobs over the warehouse built from the lake (and the detector output where needed).

Each job builds only what its report reads: the staged messages stand for the message facts (one
fact row per staged row, same columns), and detection rows are joined to them when a report needs
the message side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import marts, reports
from chanlake.plans.common import DEFAULT_RUN_TIME, detection_rows, staged_messages

DEFAULT_CHANNEL = "VelaPharmaDaily"


def _facts(spark, tables_dir, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    return staged_messages(spark, tables_dir, as_of)


def _counters(spark, tables_dir, as_of=DEFAULT_RUN_TIME) -> DataFrame:
    """The same rows without their texts, for reports that only count: no text is shuffled for them."""
    return staged_messages(spark, tables_dir, as_of, with_text=False)


def top_terms(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Most mentioned terms across all message texts."""
    return reports.top_terms(_facts(spark, tables_dir), limit)


def approx_top_terms(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Top terms estimated in one pass with bounded memory per task."""
    return reports.approx_top_terms(_facts(spark, tables_dir), limit)


def top_terms_per_channel(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most mentioned terms within each channel."""
    return reports.top_terms_per_group(_facts(spark, tables_dir), ["channel_name"], k)


def top_terms_per_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most mentioned terms per calendar month of the message date."""
    from pyspark.sql import functions as F
    facts = _facts(spark, tables_dir)
    facts = facts.withColumn("year", F.year("message_date").cast("int")).withColumn(
        "month", F.month("message_date").cast("int"))
    return reports.top_terms_per_group(facts, ["year", "month"], k)


def term_daily_mentions(spark: SparkSession, tables_dir: str, term: str = "vitamin") -> DataFrame:
    """Daily mentions of one term."""
    return reports.term_daily_mentions(_facts(spark, tables_dir), term)


def channel_summary(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """One channel's row of the channel dimension."""
    return reports.channel_summary(marts.dim_channels(_counters(spark, tables_dir)), channel)


def channel_daily_activity(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """One channel's posts and views per day."""
    return reports.channel_daily_activity(_counters(spark, tables_dir), channel)


def channel_activity_report(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """One channel's summary with its nested daily series."""
    facts = _counters(spark, tables_dir)
    return reports.channel_activity_report(marts.dim_channels(facts), facts, channel)


def search_messages(spark: SparkSession, tables_dir: str, query: str = "item_code", limit: int = 20) -> DataFrame:
    """Newest messages matching a search pattern."""
    return reports.search_messages(_facts(spark, tables_dir), query, limit)


def search_match_counts(spark: SparkSession, tables_dir: str, query: str = "item_code") -> DataFrame:
    """All matches of a search pattern per channel."""
    return reports.search_match_counts(_facts(spark, tables_dir), query)


def channel_image_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and image share per channel."""
    return reports.channel_image_usage(_counters(spark, tables_dir))


def channel_daily_activity_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and views per channel and day, all channels."""
    return reports.channel_daily_activity_all(_counters(spark, tables_dir))


def channel_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_weekly_activity(_counters(spark, tables_dir))


def channel_engagement_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean views and forwards per channel."""
    return reports.channel_engagement_weekly(_counters(spark, tables_dir))


def channel_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_monthly_activity(_counters(spark, tables_dir))


def channel_posting_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean views per channel and UTC hour of day, to schedule posts when readers are active."""
    return reports.channel_posting_hours(_counters(spark, tables_dir))


def weekday_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_activity(_counters(spark, tables_dir))


def channel_type_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_type_daily_activity(_counters(spark, tables_dir))


def channel_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_type_summary(_counters(spark, tables_dir))


def image_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.image_rate_daily(_counters(spark, tables_dir))


def image_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per detection channel and image category (matched to a message or not)."""
    from pyspark.sql import functions as F
    rows = detection_rows(spark, tables_dir).where(F.col("detected_class").isNotNull())
    return reports.image_category_counts(rows)


def visual_content_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image usage per message channel with distinct messages per image category."""
    usage = reports.channel_image_usage(_counters(spark, tables_dir))
    return reports.visual_content_report(usage, image_category_counts(spark, tables_dir))


def visual_content_by_channel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.visual_content_by_channel_type(visual_content_report(spark, tables_dir))


def _detection_facts(spark, tables_dir) -> DataFrame:
    return reports.detections_with_messages(detection_rows(spark, tables_dir), _counters(spark, tables_dir))


def engagement_by_image_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_by_image_category(_detection_facts(spark, tables_dir))


def image_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    rows = detection_rows(spark, tables_dir).where(F.col("detected_class").isNotNull())
    return reports.image_coverage(_counters(spark, tables_dir), rows)


def orphan_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_detections(_detection_facts(spark, tables_dir))
