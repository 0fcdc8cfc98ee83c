"""The star schema: channel and date dimensions, message and detection facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import dates as D
from chanlake.functions.joins import join_dimension
from chanlake.functions.numbers import mean_half_away

# Channel type rules: the first substring found in the lower-cased channel name decides; else the default.
CHANNEL_TYPE_RULES = (
    ("pharma", "Pharmaceutical"),
    ("cosmet", "Cosmetics"),
    ("chem", "Medical"),
    ("lobelia", "Cosmetics"),
    ("tikvah", "Pharmaceutical"),
)
DEFAULT_CHANNEL_TYPE = "Medical"
CHANNEL_TYPES = ("Pharmaceutical", "Cosmetics", "Medical")


def channel_type(name: Column, rules=CHANNEL_TYPE_RULES, default: str = DEFAULT_CHANNEL_TYPE) -> Column:
    """Classify a channel name by the first matching rule."""
    lowered = F.lower(name)
    expr = None
    for needle, label in rules:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def channel_totals(staged: DataFrame) -> DataFrame:
    """Per channel: first and last post, posts and views. Totals of several sets of messages add up (`merged_totals`)."""
    return staged.groupBy("channel_name").agg(
        F.min("message_date").alias("first_post_date"),
        F.max("message_date").alias("last_post_date"),
        F.count(F.lit(1)).cast("long").alias("total_posts"),
        F.sum(F.col("views").cast("long")).alias("views_sum"),
    )


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per channel from totals of several sets of messages."""
    return totals.groupBy("channel_name").agg(
        F.min("first_post_date").alias("first_post_date"), F.max("last_post_date").alias("last_post_date"),
        F.sum("total_posts").alias("total_posts"), F.sum("views_sum").alias("views_sum"))


def channels_of(totals: DataFrame) -> DataFrame:
    """The channel dimension from one row of totals per channel.

    The mean is exact and rounded half away from zero to 2 places. The key is the 1-based position of
    the name in binary order; the single ordered window sees only as many rows as there are channels.
    """
    return totals.select(
        F.row_number().over(Window.orderBy("channel_name")).cast("long").alias("channel_key"),
        "channel_name",
        channel_type(F.col("channel_name")).alias("channel_type"),
        "first_post_date", "last_post_date", "total_posts",
        mean_half_away(F.col("views_sum"), F.col("total_posts")).alias("avg_views"),
    )


def dim_channels(staged: DataFrame) -> DataFrame:
    """One row per channel of the staged messages: key, type, first and last post, post count and mean views."""
    return channels_of(channel_totals(staged))


def date_spine(staged: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest message date, inclusive; no messages give no days."""
    bounds = staged.agg(F.min(D.utc_date(F.col("message_date"))).alias("lo"),
                        F.max(D.utc_date(F.col("message_date"))).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))


def date_attributes(d: Column) -> list:
    """The date dimension's columns for a date column."""
    return [
        D.date_key(d).alias("date_key"),
        d.alias("full_date"),
        D.day_of_week(d).alias("day_of_week"),
        D.padded_name(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        D.padded_name(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        D.day_of_week(d).isin(0, 6).alias("is_weekend"),
    ]


def dim_dates(staged: DataFrame) -> DataFrame:
    """The calendar dimension over the date spine. week_of_year is the ISO week, year the calendar year."""
    return date_spine(staged).select(*date_attributes(F.col("full_date")))


FCT_MESSAGE_COLUMNS = ("message_id", "channel_key", "date_key", "channel_name", "message_text", "message_length",
                       "views", "forwards", "has_media", "has_image", "message_date", "loaded_at")


def fct_messages(staged: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Each staged message with its channel key and date key (NULL when unmatched).

    Both dimensions are small and joined with a size-checked broadcast, so the facts never shuffle.
    """
    facts = staged.withColumn("_date", D.utc_date(F.col("message_date")))
    facts = join_dimension(facts, channels.select("channel_name", "channel_key"), "channel_name", "left")
    facts = join_dimension(facts, dates.select(F.col("full_date").alias("_date"), "date_key"), "_date", "left")
    return facts.select(*FCT_MESSAGE_COLUMNS)


FCT_DETECTION_COLUMNS = ("message_id", "channel_key", "date_key", "channel_name", "detected_class",
                         "confidence_score", "image_category", "total_detections", "views", "forwards",
                         "message_date", "processed_at")


def fct_image_detections(raw_detections: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw detections with a class, joined to their message on (message_id, channel_name).

    Sentinel rows and repeats stay; detections without a message keep NULL message columns. Both
    sides grow with the data, so this is a shuffle join; a message with very many detection rows is
    split by adaptive skew-join handling.
    """
    det = raw_detections.where(F.col("detected_class").isNotNull()).select(
        "message_id", "channel_name", "detected_class",
        F.col("confidence_score").cast("decimal(6,4)").alias("confidence_score"),
        "image_category", F.col("total_detections").cast("int").alias("total_detections"),
        F.col("processed_at").cast("timestamp").alias("processed_at"))
    msg = facts.select("message_id", "channel_name", "channel_key", "date_key", "views", "forwards", "message_date")
    keyed = F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
    # Rows with a NULL key match nothing; routing them around the join keeps them off one hot partition.
    unmatched = det.where(~keyed).select(
        *[F.lit(None).cast(msg.schema[c].dataType).alias(c) if c in ("channel_key", "date_key", "views", "forwards",
                                                                     "message_date") else F.col(c)
          for c in FCT_DETECTION_COLUMNS])
    matched = det.where(keyed).join(msg, ["message_id", "channel_name"], "left").select(*FCT_DETECTION_COLUMNS)
    return matched.unionByName(unmatched)
