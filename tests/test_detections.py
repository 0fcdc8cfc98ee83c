"""Detection rows, categories, summaries, the CSV export and reload, and distributed detector runs."""

import csv
import datetime as dt
import glob
import io
import os

import numpy as np

from chanlake.operators import detections as det
from chanlake.operators.inference import detect_objects

RUN = dt.datetime(2025, 1, 3, 10, 0, 0)


def F32(x):
    """Detector confidences are single precision widened to double."""
    return float(np.float32(x))


# Made-up detector output for the test; the 9.jpg run failed.
RESULTS = [
    ("data/raw/images/CheMed123/1.jpg", RUN, [(0, "person", F32(0.91)), (39, "bottle", F32(0.80)),
                                              (39, "bottle", 0.40625)], None),
    ("data/raw/images/CheMed123/2.jpg", RUN, [], None),
    ("data/raw/images/CheMed123/logo.png", RUN, [(74, "clock", F32(0.50))], None),
    ("data/raw/images/CheMed123/9.jpg", RUN, None, "cannot identify image file"),
    ("data/raw/images/tikvahpharma/1.jpg", RUN, [(39, "bottle", F32(0.66)), (0, "person", F32(0.35))], None),
    ("data/raw/images/tikvahpharma/77.jpg", RUN, [(0, "person", F32(0.70))], None),
]
SCHEMA = ("image_path string, processed_at timestamp, "
          "boxes array<struct<class_id:int,class_name:string,confidence:double>>, error string")


def _results(spark):
    return spark.createDataFrame(RESULTS, SCHEMA)


def test_detection_rows(spark):
    rows = det.detection_rows(_results(spark)).collect()
    by_image = {}
    for r in rows:
        by_image.setdefault(r.image_path.split("images/")[1], []).append(r)
    assert sorted(by_image) == ["CheMed123/1.jpg", "CheMed123/2.jpg", "CheMed123/logo.png", "tikvahpharma/1.jpg",
                                "tikvahpharma/77.jpg"]
    one = by_image["CheMed123/1.jpg"]
    assert [r.image_category for r in one] == ["promotional"] * 3
    assert sorted(r.confidence_score for r in one) == [0.4062, 0.8, 0.91]
    assert {r.total_detections for r in one} == {3}
    sentinel = by_image["CheMed123/2.jpg"][0]
    assert (sentinel.detected_class, sentinel.confidence_score, sentinel.image_category,
            sentinel.total_detections, sentinel.message_id) == ("none", 0.0, "other", 0, 2)
    logo = by_image["CheMed123/logo.png"][0]
    assert logo.message_id is None and logo.image_category == "other" and logo.channel_name == "CheMed123"
    tik = by_image["tikvahpharma/1.jpg"]
    assert [(r.detected_class, r.image_category, r.total_detections) for r in tik] == [
        ("bottle", "product_display", 1)]
    assert by_image["tikvahpharma/77.jpg"][0].image_category == "lifestyle"


def test_summary_and_top_classes(spark):
    rows = det.detection_rows(_results(spark))
    summary = [tuple(r) for r in det.detection_summary(rows).collect()]
    assert summary == [(None, 7, 5), ("promotional", 3, 1), ("other", 2, 2), ("lifestyle", 1, 1),
                       ("product_display", 1, 1)]
    top = [tuple(r) for r in det.top_detected_classes(rows, 10).collect()]
    assert top == [(1, "bottle", 3), (2, "person", 2), (3, "clock", 1)]


def test_image_categories(spark):
    cats = {r.image_path.split("images/")[1]: r for r in det.image_categories(_results(spark)).collect()}
    assert cats["CheMed123/1.jpg"].classes == ["bottle", "person"]
    assert cats["CheMed123/2.jpg"].max_confidence is None and cats["CheMed123/2.jpg"].kept_boxes == 0
    assert cats["tikvahpharma/1.jpg"].kept_boxes == 1


def _read_csv_files(path):
    rows = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            rows.append(list(csv.reader(fh)))
    return rows


def _stub_factory():
    def detect(path, content):
        if content == b"boom":
            raise OSError("unreadable")
        return [(0, "person", 0.9)] if path.endswith("1.jpg") else []
    return detect


def test_detect_objects_isolates_failures(spark):
    # Made-up image bytes for the test.
    images = spark.createDataFrame([("i/a/1.jpg", b"\xff\xd8..\xff\xd9"), ("i/a/2.jpg", b"boom"),
                                    ("i/a/3.jpg", b"")], "image_path string, content binary")
    out = {r.image_path: r for r in detect_objects(images, _stub_factory, RUN).collect()}
    assert out["i/a/1.jpg"].boxes[0].class_name == "person" and out["i/a/1.jpg"].error is None
    assert out["i/a/2.jpg"].boxes is None and "unreadable" in out["i/a/2.jpg"].error
    assert out["i/a/3.jpg"].boxes == []
    default = {r.image_path: r.error for r in detect_objects(images, processed_at=RUN).collect()}
    assert default["i/a/1.jpg"] is None and default["i/a/2.jpg"] and default["i/a/3.jpg"]
    rows = det.detection_rows(detect_objects(images, _stub_factory, RUN))
    assert rows.count() == 2
