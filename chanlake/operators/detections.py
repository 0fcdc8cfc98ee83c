"""From stored photos and detector output to raw detection rows and their summaries.

All steps are narrow (no shuffle) until a summary groups the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.paths import channel_from_path, is_detector_image, message_id_from_path

CONFIDENCE_THRESHOLD = 0.35
# Class names that mark a person and a product in the image categories.
PERSON_CLASSES = ("person",)
PRODUCT_CLASSES = ("bottle", "cup", "bowl", "vase", "book", "scissors", "toothbrush", "handbag", "backpack",
                   "suitcase")
IMAGE_CATEGORIES = ("promotional", "product_display", "lifestyle", "other")
SENTINEL_CLASS = "none"

DETECTION_COLUMNS = ("image_path", "message_id", "channel_name", "detected_class", "confidence_score",
                     "image_category", "total_detections", "processed_at")


def scan_images(image_files: DataFrame) -> DataFrame:
    """Stored files the detector is given, with the message id and channel read from the path."""
    return image_files.where(is_detector_image(F.col("path"))).select(
        F.col("path").alias("image_path"),
        message_id_from_path(F.col("path")).alias("message_id"),
        channel_from_path(F.col("path")).alias("channel_name"),
        "length", "modification_time")


def kept_boxes(boxes: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Boxes at or above the threshold, compared on the given double (single-precision 0.35 fails)."""
    return F.filter(F.coalesce(boxes, F.array()), lambda b: b["confidence"] >= F.lit(threshold))


def image_category(kept: Column, person=PERSON_CLASSES, products=PRODUCT_CLASSES) -> Column:
    """'promotional' (person and product), 'product_display', 'lifestyle' (person only) or 'other'."""
    has_person = F.exists(kept, lambda b: b["class_name"].isin(list(person)))
    has_product = F.exists(kept, lambda b: b["class_name"].isin(list(products)))
    return (F.when(has_person & has_product, "promotional")
            .when(has_product, "product_display")
            .when(has_person, "lifestyle")
            .otherwise("other"))


def successful_runs(detector_results: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Detector runs without an error, with their kept boxes and image category."""
    runs = detector_results.where(F.col("error").isNull())
    kept = kept_boxes(F.col("boxes"), threshold)
    return runs.select("image_path", "processed_at", kept.alias("kept")).withColumn(
        "image_category", image_category(F.col("kept")))


def image_categories(detector_results: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """One row per successful run: kept box count, sorted distinct classes, category and top confidence."""
    runs = successful_runs(detector_results, threshold)
    return runs.select(
        "image_path", "processed_at",
        F.size("kept").cast("int").alias("kept_boxes"),
        F.array_sort(F.array_distinct(F.transform("kept", lambda b: b["class_name"]))).alias("classes"),
        "image_category",
        F.array_max(F.transform("kept", lambda b: b["confidence"])).alias("max_confidence"))


def detection_rows(detector_results: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Raw detection rows: one per kept box, or one sentinel ('none', 0.0, 'other', 0) per run without any.

    Confidence is rounded half-even to 4 places; equal boxes stay separate rows; every run counts.
    """
    runs = successful_runs(detector_results, threshold)
    n = F.size("kept")
    boxes = F.transform("kept", lambda b: F.struct(
        b["class_name"].alias("detected_class"),
        F.bround(b["confidence"], 4).alias("confidence_score")))
    sentinel = F.array(F.struct(F.lit(SENTINEL_CLASS).alias("detected_class"),
                                F.lit(0.0).alias("confidence_score")))
    rows = runs.select(
        "image_path", "processed_at", "image_category", n.cast("int").alias("total_detections"),
        F.explode(F.when(n > 0, boxes).otherwise(sentinel)).alias("b"))
    return rows.select(
        "image_path",
        message_id_from_path(F.col("image_path")).alias("message_id"),
        channel_from_path(F.col("image_path")).alias("channel_name"),
        F.col("b.detected_class").alias("detected_class"),
        F.col("b.confidence_score").cast("double").alias("confidence_score"),
        "image_category",
        "total_detections",
        "processed_at")


RAW_DETECTION_COLUMNS = ("image_path string, message_id bigint, channel_name string, detected_class string, "
                         "confidence_score decimal(6,4), image_category string, total_detections int, "
                         "processed_at timestamp, loaded_at timestamp")


def raw_detection_rows(rows: DataFrame, loaded_at) -> DataFrame:
    """Detection rows as stored in the raw detection table: confidence decimal(6,4), stamped with loaded_at."""
    return rows.select(
        "image_path", "message_id", "channel_name", "detected_class",
        F.col("confidence_score").cast("decimal(6,4)").alias("confidence_score"),
        "image_category", "total_detections", F.col("processed_at").cast("timestamp").alias("processed_at"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def detection_summary(rows: DataFrame) -> DataFrame:
    """Rows and distinct images per image category plus a total row (category NULL), total first."""
    summary = rows.rollup("image_category").agg(
        F.count(F.lit(1)).alias("detection_rows"),
        F.countDistinct("image_path").alias("images"),
        F.grouping("image_category").alias("_total"))
    return (summary.orderBy(F.col("_total").desc(), F.col("detection_rows").desc(), F.col("image_category").asc())
            .select("image_category", "detection_rows", "images"))


def _check_k(k: int, low: int = 1, high: int | None = None) -> None:
    if not isinstance(k, int) or k < low or (high is not None and k > high):
        raise ValueError(f"k must be an integer in [{low}, {high if high is not None else 'inf'}]")


def top_detected_classes(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent detected classes (sentinel excluded), ties by class name; rank 1..k."""
    _check_k(k)
    counts = rows.where(F.col("detected_class") != SENTINEL_CLASS).groupBy("detected_class").agg(
        F.count(F.lit(1)).alias("detections"))
    top = counts.orderBy(F.col("detections").desc(), F.col("detected_class").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("detections").desc(), F.col("detected_class").asc())).cast("int"))
    return ranked.select("rank", "detected_class", "detections")


def class_counts_per_channel(rows: DataFrame) -> DataFrame:
    """Per (channel, class): detections, distinct images and mean rounded confidence; sentinel excluded."""
    return rows.where(F.col("detected_class") != SENTINEL_CLASS).groupBy("channel_name", "detected_class").agg(
        F.count(F.lit(1)).alias("detections"),
        F.countDistinct("image_path").alias("images"),
        F.avg(F.col("confidence_score").cast("double")).alias("avg_confidence"))
