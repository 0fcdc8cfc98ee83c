"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each `<query>.sql` runs over views named after the input tables. The shared steps are written
once, as lists of CTEs that end with a comma: a line such as `/*lake*/` is replaced by the list in `_lake.sql`.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PARTS = {"/*lake*/": "_lake.sql", "/*posts*/": "_posts.sql", "/*staging*/": "_staging.sql", "/*detections*/": "_detections.sql"}


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    for marker, part in PARTS.items():
        if marker in text:
            text = text.replace(marker, (HERE / part).read_text())
    return text


def available() -> list:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
