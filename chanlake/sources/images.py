"""Stored photo folders read as a binary-file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Detector inputs, matched case-sensitively by the file listing.
IMAGE_GLOB = "*.{jpg,jpeg,png,webp}"


def read_image_directory(spark: SparkSession, root: str, data_root: str | None = None,
                         detector_images_only: bool = False) -> DataFrame:
    """List image files under `root` as (path, modification_time, length, content).

    Paths are made relative to `data_root` (the folder holding `data/raw/images`; default `root`),
    so the message id and channel parse from them as from the collector's relative paths. With
    detector_images_only only lower-case jpg, jpeg, png and webp files are listed. Spark skips files
    whose names start with '_' or '.'.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if detector_images_only:
        reader = reader.option("pathGlobFilter", IMAGE_GLOB)
    files = reader.load(root)
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_root or root).toUri().getPath().rstrip("/")
    relative = F.regexp_replace(F.col("path"), r"^file:", "")
    relative = F.when(relative.startswith(base + "/"), F.substring(relative, len(base) + 2, 1 << 30)).otherwise(relative)
    return files.select(relative.alias("path"), F.col("modificationTime").alias("modification_time"), "length",
                        "content")
