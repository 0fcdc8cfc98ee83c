"""Reports over the message and detection facts.

Reports take the fact columns they need. Columns of the date dimension are functions of the UTC
message date, and the channel type a function of the channel name, so reports derive them in place
instead of joining the dimensions: the date dimension covers every staged day and the channel
dimension every staged channel, which makes those joins exact lookups that change no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import dates as D
from chanlake.functions.numbers import percent, percent_python_round1
from chanlake.functions.text import STOP_WORDS, TERM_PATTERN, is_stop_word, matches_query, terms
from chanlake.operators.detections import IMAGE_CATEGORIES
from chanlake.operators.marts import channel_type


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if not isinstance(value, int) or isinstance(value, bool) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer in [{low}, {high}]")


def _day(facts: DataFrame) -> Column:
    return D.utc_date(F.col("message_date"))


# ---------------------------------------------------------------- terms

def term_occurrences(facts: DataFrame, stop_words=STOP_WORDS, keep=()) -> DataFrame:
    """One row per term occurrence in message texts (stop words dropped), with the columns in `keep`."""
    rows = facts.where(F.col("message_text").isNotNull()).select(
        *keep, F.explode(terms(F.col("message_text"))).alias("term"))
    return rows.where(~is_stop_word(F.col("term"), stop_words))


def top_terms(facts: DataFrame, limit: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """The `limit` (1-100) most mentioned terms; occurrences are counted, ties by term ascending."""
    _check_range("limit", limit, 1, 100)
    counts = term_occurrences(facts, stop_words).groupBy("term").agg(F.count(F.lit(1)).alias("mention_count"))
    return counts.orderBy(F.col("mention_count").desc(), F.col("term").asc()).limit(limit)


def top_terms_per_group(facts: DataFrame, group_cols, k: int = 5, stop_words=STOP_WORDS) -> DataFrame:
    """Per group, the k (1-100) most mentioned terms with rank 1..k, ties by term ascending.

    The rank filter plans as a window group limit, applied before and after the shuffle, so each
    task forwards at most k terms per group.
    """
    _check_range("k", k, 1, 100)
    counts = (term_occurrences(facts, stop_words, keep=group_cols)
              .groupBy(*group_cols, "term").agg(F.count(F.lit(1)).alias("mention_count")))
    w = Window.partitionBy(*group_cols).orderBy(F.col("mention_count").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*group_cols, "rank", "term", "mention_count")


def term_daily_mentions(facts: DataFrame, term: str = "vitamin", stop_words=STOP_WORDS) -> DataFrame:
    """Per UTC day: occurrences of one term, messages holding it and distinct channels among them."""
    import re
    t = (term or "").lower()
    if not re.fullmatch(TERM_PATTERN, t):
        raise ValueError("term must be 3 or more letters a-z")
    if t in stop_words:
        return facts.sparkSession.createDataFrame([], "date date, mentions bigint, messages bigint, channels bigint")
    hits = facts.where(F.col("message_text").isNotNull() & F.lower(F.col("message_text")).contains(t)).select(
        _day(facts).alias("date"), "channel_name",
        F.size(F.filter(terms(F.col("message_text")), lambda x: x == F.lit(t))).alias("n"))
    return (hits.where(F.col("n") > 0).groupBy("date").agg(
        F.sum("n").cast("long").alias("mentions"),
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("channel_name").alias("channels")))


# ---------------------------------------------------------------- search

def search_messages(facts: DataFrame, query: str = "item_code", limit: int = 20) -> DataFrame:
    """Case-insensitive '%query%' search, newest first (then channel, id), first `limit` (1-100) rows."""
    _check_range("limit", limit, 1, 100)
    hits = facts.where(F.col("message_text").isNotNull() & matches_query(F.col("message_text"), query))
    return (hits.orderBy(F.col("message_date").desc(), F.col("channel_name").asc(), F.col("message_id").asc())
            .limit(limit)
            .select("message_id", "channel_name", "message_text", "message_date", "views", "forwards", "has_image"))


def search_match_counts(facts: DataFrame, query: str = "item_code") -> DataFrame:
    """All matches of a search per channel, with the first and last matching message time."""
    hits = facts.where(F.col("message_text").isNotNull() & matches_query(F.col("message_text"), query))
    return hits.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("message_date").alias("first_match"),
        F.max("message_date").alias("last_match"))


# ---------------------------------------------------------------- activity

def channel_daily_activity_all(facts: DataFrame) -> DataFrame:
    """Posts and total views per (channel, day with posts); date as 'YYYY-MM-DD'."""
    return (facts.groupBy("channel_name", _day(facts).alias("d"))
            .agg(F.count(F.lit(1)).alias("message_count"), F.sum(F.col("views").cast("long")).alias("total_views"))
            .select("channel_name", F.date_format("d", "yyyy-MM-dd").alias("date"), "message_count",
                    "total_views"))


def channel_daily_activity(facts: DataFrame, channel: str) -> DataFrame:
    """One channel's posts and views per day, in date order; an unknown channel gives no rows."""
    one = facts.where(F.col("channel_name") == F.lit(channel))
    return channel_daily_activity_all(one).drop("channel_name").orderBy("date")


def channel_summary(channels: DataFrame, channel: str) -> DataFrame:
    """Look up one channel of the channel dimension (exact name); mean views as double, NULL as 0.0."""
    return channels.where(F.col("channel_name") == F.lit(channel)).select(
        "channel_name", "channel_type", "total_posts",
        F.coalesce(F.col("avg_views").cast("double"), F.lit(0.0)).alias("avg_views"),
        "first_post_date", "last_post_date")


def channel_activity_report(channels: DataFrame, facts: DataFrame, channel: str) -> DataFrame:
    """The channel summary with its daily series nested as a date-sorted array of structs."""
    daily = (channel_daily_activity_all(facts.where(F.col("channel_name") == F.lit(channel)))
             .groupBy("channel_name")
             .agg(F.sort_array(F.collect_list(F.struct("date", "message_count", "total_views"))).alias("daily")))
    summary = channel_summary(channels, channel)
    empty = F.array().cast("array<struct<date:string,message_count:bigint,total_views:bigint>>")
    return (summary.join(daily, "channel_name", "left")
            .withColumn("daily", F.coalesce(F.col("daily"), empty)))


def channel_weekly_activity(facts: DataFrame) -> DataFrame:
    """Posts and views per channel and ISO week (the ISO year owns the week)."""
    d = _day(facts)
    return facts.groupBy(
        "channel_name", D.iso_year(d).alias("iso_year"), F.weekofyear(d).cast("int").alias("iso_week"),
        D.iso_week_start(d).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("views").cast("long")).alias("total_views"))


def channel_monthly_activity(facts: DataFrame) -> DataFrame:
    """Posts, views, forwards and image posts per channel and calendar month."""
    d = _day(facts)
    return facts.groupBy("channel_name", F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.sum(F.col("views").cast("long")).alias("total_views"),
             F.sum(F.col("forwards").cast("long")).alias("total_forwards"),
             F.count_if(F.col("has_image")).alias("messages_with_images"))


def channel_posting_hours(facts: DataFrame) -> DataFrame:
    """One row per channel and UTC hour (0 to 23) with posts: their number and mean views, over all days."""
    return facts.groupBy("channel_name", F.hour("message_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("views").alias("avg_views"))


def weekday_activity(facts: DataFrame) -> DataFrame:
    """Posts, views and channels by channel type and day of week (0 = Sunday)."""
    dow = D.day_of_week(_day(facts))
    return facts.groupBy(channel_type(F.col("channel_name")).alias("channel_type"), dow.alias("day_of_week")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.sum(F.col("views").cast("long")).alias("total_views"),
             F.countDistinct("channel_name").alias("channels")) \
        .select("channel_type", "day_of_week", F.col("day_of_week").isin(0, 6).alias("is_weekend"),
                "messages", "total_views", "channels")


def channel_type_daily_activity(facts: DataFrame) -> DataFrame:
    """Posts, views and posting channels per channel type and day."""
    return facts.groupBy(channel_type(F.col("channel_name")).alias("channel_type"), _day(facts).alias("full_date")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.sum(F.col("views").cast("long")).alias("total_views"),
             F.countDistinct("channel_name").alias("channels"))


def channel_type_summary(facts: DataFrame) -> DataFrame:
    """Channels, posts, views and image use per channel type, busiest type first."""
    out = facts.groupBy(channel_type(F.col("channel_name")).alias("channel_type")).agg(
        F.countDistinct("channel_name").alias("channels"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("views").cast("long")).alias("total_views"),
        F.count_if(F.col("has_image")).alias("messages_with_images"))
    return (out.withColumn("image_rate_pct", percent(F.col("messages_with_images"), F.col("messages")))
            .orderBy(F.col("messages").desc(), F.col("channel_type").asc()))


def image_rate_daily(facts: DataFrame) -> DataFrame:
    """Per channel and day: posts, posts with an image and their unrounded share."""
    out = facts.groupBy("channel_name", _day(facts).alias("full_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("has_image")).alias("messages_with_images"))
    return out.withColumn("image_rate_pct", percent(F.col("messages_with_images"), F.col("messages")))


# ---------------------------------------------------------------- visual content

def channel_image_usage(facts: DataFrame) -> DataFrame:
    """Per channel: messages, messages with an image and their share rounded as Python's round(x, 1)."""
    out = facts.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("total_messages"), F.count_if(F.col("has_image")).alias("messages_with_images"))
    return out.withColumn("image_rate_pct",
                          percent_python_round1(F.col("messages_with_images"), F.col("total_messages")))


def image_category_counts(detection_facts: DataFrame) -> DataFrame:
    """Distinct non-null message ids per (detection channel, image category); repeats count once."""
    return detection_facts.groupBy("channel_name", "image_category").agg(
        F.countDistinct("message_id").alias("messages"))


_CATEGORY = ("channel_name", "image_category")


def category_bitmaps(detection_facts: DataFrame) -> DataFrame:
    """Which messages show which image category: a bitmap for each block of 32,768 message ids.

    Bitmaps of several loads can be merged, where counts of distinct messages can't be added up.
    """
    rows = detection_facts.select(*_CATEGORY, F.bitmap_bucket_number("message_id").alias("block"), F.bitmap_bit_position("message_id").alias("bit"))
    return rows.groupBy(*_CATEGORY, "block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def merged_category_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_CATEGORY, "block").agg(F.bitmap_or_agg("bits").alias("bits"))


def category_counts_of_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """The same rows as `image_category_counts`, from merged bitmaps alone."""
    return bitmaps.groupBy(*_CATEGORY).agg(F.sum(F.bitmap_count("bits")).alias("messages"))


CATEGORY_COUNT_COLUMNS = tuple(f"{c}_count" for c in IMAGE_CATEGORIES)


def visual_content_report(usage: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Per message channel: image usage plus distinct messages per image category (0 when absent).

    Category counts come from all detections of the channel, matched to a message or not, so they
    may exceed messages_with_images. Sorted by messages_with_images descending, then channel.
    """
    wide = category_counts.where(F.col("channel_name").isNotNull()).groupBy("channel_name").agg(
        *[F.sum(F.when(F.col("image_category") == c, F.col("messages"))).alias(f"{c}_count")
          for c in IMAGE_CATEGORIES])
    out = usage.join(wide, "channel_name", "left")
    out = out.select("channel_name", "total_messages", "messages_with_images", "image_rate_pct",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CATEGORY_COUNT_COLUMNS])
    return out.orderBy(F.col("messages_with_images").desc(), F.col("channel_name").asc())


def visual_content_by_channel_type(report: DataFrame) -> DataFrame:
    """The visual content report summed per channel type, share re-rounded as Python's round(x, 1)."""
    out = report.groupBy(channel_type(F.col("channel_name")).alias("channel_type")).agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("total_messages").cast("long").alias("total_messages"),
        F.sum("messages_with_images").cast("long").alias("messages_with_images"),
        *[F.sum(c).cast("long").alias(c) for c in CATEGORY_COUNT_COLUMNS])
    out = out.withColumn("image_rate_pct",
                         percent_python_round1(F.col("messages_with_images"), F.col("total_messages")))
    return out.select("channel_type", "channels", "total_messages", "messages_with_images", "image_rate_pct",
                      *CATEGORY_COUNT_COLUMNS)


def detections_with_messages(detection_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Detection rows (class not NULL) with their message's views, forwards and date, and `matched`.

    The same left join on (message_id, channel_name) as the detection fact table; `matched` is
    true exactly when that table's channel_key would be set.
    """
    msg = facts.select("message_id", "channel_name", "views", "forwards", "message_date",
                       F.lit(True).alias("matched"))
    rows = detection_rows.where(F.col("detected_class").isNotNull()).drop("views", "forwards", "message_date")
    keyed = F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
    joined = rows.where(keyed).join(msg, ["message_id", "channel_name"], "left")
    # Rows with a NULL key match nothing and skip the join (they would all hash to one partition).
    unmatched = rows.where(~keyed).select(
        "*", *[F.lit(None).cast(msg.schema[c].dataType).alias(c) for c in ("views", "forwards", "message_date")],
        F.lit(None).cast("boolean").alias("matched"))
    return (joined.unionByName(unmatched)
            .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))))


def engagement_by_image_category(detection_facts: DataFrame) -> DataFrame:
    """Mean views and forwards per image category over distinct matched (message, category) pairs."""
    pairs = (detection_facts.where(F.col("matched"))
             .groupBy("message_id", "channel_name", "image_category")
             .agg(F.first("views").alias("views"), F.first("forwards").alias("forwards")))
    return pairs.groupBy("image_category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg(F.col("forwards").cast("double")).alias("avg_forwards"))


def image_coverage(facts: DataFrame, detection_facts: DataFrame) -> DataFrame:
    """Per channel: messages with an image, how many have detections, and the unrounded share."""
    processed = (detection_facts.where(F.col("message_id").isNotNull() & F.col("channel_name").isNotNull())
                 .select("message_id", "channel_name").distinct().withColumn("_hit", F.lit(True)))
    with_images = facts.where(F.col("has_image")).select("message_id", "channel_name")
    joined = with_images.join(processed, ["message_id", "channel_name"], "left")
    out = joined.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages_with_images"),
        F.count_if(F.col("_hit").isNotNull()).alias("processed"))
    return out.select("channel_name", "messages_with_images", "processed",
                      (F.col("messages_with_images") - F.col("processed")).alias("unprocessed"),
                      percent(F.col("processed"), F.col("messages_with_images")).alias("processed_pct"))


def orphan_detections(detection_facts: DataFrame) -> DataFrame:
    """Detection rows matching no message, per image: parsed id and channel, rows and distinct runs."""
    orphans = detection_facts.where(~F.col("matched"))
    return orphans.groupBy("image_path", "message_id", "channel_name").agg(
        F.count(F.lit(1)).alias("detection_rows"),
        F.countDistinct("processed_at").alias("runs"))


TRACKED_TERMS = 10_000


def term_sketch(facts: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """One row, `sketch`: about how often each term of these messages is mentioned, with bounded memory in each task.

    Counts are off by less than 4 / `TRACKED_TERMS` of all occurrences; fewer distinct terms are counted exactly.
    """
    return term_occurrences(facts, stop_words).agg(
        F.call_function("approx_top_k_accumulate", F.col("term"), F.lit(TRACKED_TERMS)).alias("sketch"))


def merged_term_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch for all messages that the given ones describe, within the same error; no message is read again."""
    return sketches.agg(F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_TERMS)).alias("sketch"))


def top_terms_of_sketch(sketch: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` (1-100) most mentioned terms by a sketch: term, mention_count."""
    _check_range("limit", limit, 1, 100)
    top = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(limit))
    return sketch.select(F.inline(top).alias("term", "mention_count"))


def approx_top_terms(facts: DataFrame, limit: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """The `limit` most mentioned terms from one pass; see `term_sketch` for the error."""
    return top_terms_of_sketch(term_sketch(facts, stop_words), limit)


def channel_engagement_weekly(facts: DataFrame) -> DataFrame:
    """Per channel and ISO week: posts and mean views and forwards, to follow which channels gain reach."""
    d = _day(facts)
    return facts.groupBy(
        "channel_name", D.iso_year(d).alias("iso_year"), F.weekofyear(d).cast("int").alias("iso_week"),
    ).agg(F.count(F.lit(1)).alias("messages"),
          F.avg(F.col("views").cast("double")).alias("avg_views"),
          F.avg(F.col("forwards").cast("double")).alias("avg_forwards"))
