"""The staging step: valid, cleaned messages from the raw message table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAGED_COLUMNS = ("message_id", "channel_name", "message_date", "message_text", "has_media", "image_path", "views",
                  "forwards", "message_length", "has_image", "loaded_at")


def _as_of(as_of) -> Column:
    return F.lit(as_of).cast("timestamp")


def filter_valid_messages(raw: DataFrame, as_of) -> DataFrame:
    """Rows with an id, a channel and a date no later than `as_of` (equal is kept; old dates are kept)."""
    return raw.where(F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
                     & F.col("message_date").isNotNull() & (F.col("message_date") <= _as_of(as_of)))


def _trim_spaces(c: Column) -> Column:
    """Leading and trailing U+0020 removed (tabs, newlines and no-break spaces stay); empty becomes NULL."""
    return F.nullif(F.trim(c, F.lit(" ")), F.lit(""))


def clean_messages(raw: DataFrame) -> DataFrame:
    """Trim text and path, default the flags and counts, and derive length and the image flag.

    One select over the raw columns: `has_image` reads the untrimmed path, so a path of ' '
    gives a NULL image_path and has_image true. Raw rows read without their texts give staged rows without
    message_text and message_length. A column `change`, which marks added and withdrawn rows, stays.
    """
    text = _trim_spaces(F.col("message_text"))
    with_text = "message_text" in raw.columns
    return raw.select(
        "message_id", "channel_name", "message_date",
        *([text.alias("message_text")] if with_text else []),
        F.coalesce(F.col("has_media"), F.lit(False)).alias("has_media"),
        _trim_spaces(F.col("image_path")).alias("image_path"),
        F.greatest(F.coalesce(F.col("views"), F.lit(0)), F.lit(0)).cast("int").alias("views"),
        F.greatest(F.coalesce(F.col("forwards"), F.lit(0)), F.lit(0)).cast("int").alias("forwards"),
        *([F.coalesce(F.char_length(text), F.lit(0)).cast("int").alias("message_length")] if with_text else []),
        (F.col("image_path").isNotNull() & (F.col("image_path") != "")).alias("has_image"),
        "loaded_at", *(["change"] if "change" in raw.columns else []),
    )


def stage_messages(raw: DataFrame, as_of) -> DataFrame:
    """Staged messages: one row per valid raw row."""
    return clean_messages(filter_valid_messages(raw, as_of))


# Staging rules checked on raw rows, in report order.
SOURCE_RULES = ("message_id_null", "channel_name_null", "message_date_null", "future_date", "negative_views",
                "negative_forwards")


def source_rule_violations(raw: DataFrame, as_of) -> DataFrame:
    """Raw rows breaking at least one staging rule, with every broken rule named in rule order."""
    checks = {
        "message_id_null": F.col("message_id").isNull(),
        "channel_name_null": F.col("channel_name").isNull(),
        "message_date_null": F.col("message_date").isNull(),
        "future_date": F.col("message_date") > _as_of(as_of),
        "negative_views": F.col("views") < 0,
        "negative_forwards": F.col("forwards") < 0,
    }
    names = F.array(*[F.when(checks[r], F.lit(r)) for r in SOURCE_RULES])
    rules = F.filter(names, lambda x: x.isNotNull())
    return (raw.select("source_file", "source_pos", "message_id", "channel_name", rules.alias("rules"))
            .where(F.size("rules") > 0))
