"""Lake folders and image folders on storage: write, read back, parse."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from chanlake.operators import quality
from chanlake.sources.images import read_image_directory
from chanlake.operators.detections import scan_images

T = dt.datetime


def _records(spark):
    # Made-up lake records for the test, including explicit nulls and a channel with a space.
    rows = [(dt.date(2025, 1, 1), "nova_pharma", 2, "nova pharma", T(2024, 12, 31, 10), "line1\nline2 \"q\"", True,
             "data/raw/images/nova pharma/2.jpg", 10, 1),
            (dt.date(2025, 1, 1), "nova_pharma", 1, "nova pharma", T(2024, 12, 30, 9), None, False, None, None, 0),
            (dt.date(2025, 1, 2), "chem", 5, "Chem", T(2025, 1, 2, 1, 2, 3), "x", False, None, 3, None)]
    return spark.createDataFrame(rows, "scrape_date date, channel_slug string, message_id bigint, "
                                       "channel_name string, message_date timestamp, message_text string, "
                                       "has_media boolean, image_path string, views int, forwards int")


def test_image_directory(spark, tmp_dir):
    images = os.path.join(tmp_dir, "data", "raw", "images")
    for rel, data in [("CheMed123/1.jpg", b"\xff\xd8x\xff\xd9"), ("CheMed123/logo.png", b"png"),
                      ("CheMed123/2.JPG", b"up"), ("CheMed123/3.jpg.part", b"p"), ("7.jpg", b"top")]:
        os.makedirs(os.path.dirname(os.path.join(images, rel)), exist_ok=True)
        with open(os.path.join(images, rel), "wb") as fh:
            fh.write(data)
    listed = read_image_directory(spark, images, data_root=tmp_dir, detector_images_only=True)
    got = {r.image_path: (r.message_id, r.channel_name) for r in scan_images(listed).collect()}
    assert got == {"data/raw/images/CheMed123/1.jpg": (1, "CheMed123"),
                   "data/raw/images/CheMed123/logo.png": (None, "CheMed123"),
                   "data/raw/images/7.jpg": (7, "7.jpg")}
    assert read_image_directory(spark, images, data_root=tmp_dir).count() == 5


def test_check_column_rules_names_every_failed_rule(spark):
    df = spark.createDataFrame([(1, None, "x", -1), (2, "a", "ok", 0), (3, "b", None, 5)],
                               "id int, name string, kind string, views int")
    out = {r.id: r.failed_rules for r in quality.check_column_rules(
        df, not_null=["name"], accepted_values={"kind": ["ok"]}, predicates={"negative_views": F.col("views") < 0},
        keep=["id"]).collect()}
    assert out == {1: ["name_not_null", "kind_accepted_values", "negative_views"]}
