"""Distributed object detection over stored photos.

The detector is supplied by the caller as a factory: a zero-argument callable returning a function
`detect(image_path, content) -> list of (class_id, class_name, confidence)`. The factory runs once
per task (a model is loaded once per partition, not per image); images go to Python in Arrow
batches through `mapInPandas`. An image whose detection raises yields a row with `error` set and
no boxes, and the job continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETECTOR_OUTPUT_SCHEMA = ("image_path string, processed_at timestamp, "
                          "boxes array<struct<class_id:int,class_name:string,confidence:double>>, error string")

_JPEG = (b"\xff\xd8", b"\xff\xd9")
_PNG = b"\x89PNG\r\n\x1a\n"


class ContainerCheckDetector:
    """A stand-in detector that only checks the image container and reports no objects.

    It rejects empty files and bytes that are not a complete JPEG, PNG or WEBP container, which is
    what isolates unreadable images. Plug a real model in through `detect_objects(detector_factory=...)`.
    """

    def __call__(self, image_path: str, content: bytes) -> list:
        if not content:
            raise ValueError("empty image file")
        data = bytes(content)
        if data.startswith(_JPEG[0]) and data.endswith(_JPEG[1]):
            return []
        if data.startswith(_PNG) and b"IEND" in data[-16:]:
            return []
        if data[:4] == b"RIFF" and data[8:12] == b"WEBP":
            return []
        raise ValueError("not a readable JPEG, PNG or WEBP image")


def container_check_factory():
    return ContainerCheckDetector()


def detect_objects(images: DataFrame, detector_factory=container_check_factory, processed_at=None) -> DataFrame:
    """Run a detector over (image_path, content) rows in parallel.

    Returns (image_path, processed_at, boxes, error), the shape of a detector results table. The
    per-image call is the only Python step; everything around it stays in Spark.
    """
    import pandas as pd

    def run(batches):
        detect = detector_factory()
        for pdf in batches:
            boxes, errors = [], []
            for path, content in zip(pdf["image_path"], pdf["content"]):
                try:
                    found = detect(path, content)
                    boxes.append([{"class_id": int(c), "class_name": str(n), "confidence": float(p)}
                                  for c, n, p in found])
                    errors.append(None)
                except Exception as exc:
                    boxes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"image_path": pdf["image_path"], "processed_at": pdf["processed_at"],
                                "boxes": boxes, "error": errors})

    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    return images.select("image_path", "content", stamp.alias("processed_at")).mapInPandas(
        run, DETECTOR_OUTPUT_SCHEMA)
