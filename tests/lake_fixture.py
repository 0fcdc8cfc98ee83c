"""A small message lake built in the tests: made-up channels and posts, with deliberately broken files."""

import datetime as dt
import json

GOLDEN = {
    "2025-01-01/chemed123.json": [
        {"message_id": 1, "channel_name": "CheMed123", "message_date": "2024-12-28T09:00:00+00:00",
         "message_text": "  Paracetamol 500mg, paracetamol syrup available  ", "has_media": True,
         "image_path": "data/raw/images/CheMed123/1.jpg", "views": 100, "forwards": 2},
        {"message_id": 2, "channel_name": "CheMed123", "message_date": "2024-12-28T23:30:00-02:00",
         "message_text": "   ", "has_media": None, "image_path": " ", "views": -5, "forwards": None},
        {"message_id": 3, "channel_name": "CheMed123", "message_date": "2024-12-29T12:00:00+00:00",
         "message_text": "ሰላም 💊 Vitamin B12"},
    ],
    "2025-01-01/tikvahpharma.json": [
        {"message_id": 1, "channel_name": "tikvahpharma", "message_date": "2025-01-01T08:00:00+00:00",
         "message_text": "50% off PARACETAMOL", "has_media": True,
         "image_path": "data/raw/images/tikvahpharma/1.jpg", "views": 300, "forwards": 7},
        {"message_id": None, "channel_name": "tikvahpharma", "message_date": "2025-01-01T09:00:00+00:00"},
        {"message_id": None, "channel_name": "tikvahpharma", "message_date": "2025-01-01T09:00:00+00:00"},
        {"message_id": 2, "channel_name": "tikvahpharma", "message_date": None},
        {"message_id": 3, "channel_name": "tikvahpharma", "message_date": "2099-01-01T00:00:00+00:00"},
    ],
    "2025-01-02/chemed123.json": {"message_id": 1, "channel_name": "CheMed123",
                                  "message_date": "2024-12-28T09:00:00+00:00", "message_text": "edited",
                                  "views": 999},
    "2025-01-02/lobelia4cosmetics.json": [
        {"message_id": 1, "channel_name": "lobelia4cosmetics", "message_date": "2024-12-30T10:00:00+00:00",
         "message_text": "Crème vitamin", "has_media": True, "image_path": None, "views": 51, "forwards": 0},
    ],
    "2025-01-02/badtype.json": [
        {"message_id": 8, "channel_name": "badtype", "message_date": "2025-01-01T00:00:00+00:00", "views": "x"},
        {"message_id": 9, "channel_name": "badtype", "message_date": "2025-01-01T00:00:00+00:00", "views": 1},
    ],
}
TRUNCATED = {"2025-01-02/broken.json": '[{"message_id": 4},'}


def lake_rows(files: dict, raw: dict | None = None) -> list:
    """(file_path, scrape_date, written_at, body) rows; dict/list values are serialized, str kept as text."""
    rows = []
    items = [(k, json.dumps(v, ensure_ascii=False, indent=2)) for k, v in files.items()]
    items += list((raw or {}).items())
    for i, (path, body) in enumerate(items):
        day = dt.date.fromisoformat(path.split("/")[0])
        written = dt.datetime(day.year, day.month, day.day, 6, 0, i)
        rows.append((f"telegram_messages/{path}", day, written, body))
    return rows


LAKE_SCHEMA = "file_path string, scrape_date date, written_at timestamp, body string"


def golden_lake(spark):
    return spark.createDataFrame(lake_rows(GOLDEN, TRUNCATED), LAKE_SCHEMA)
