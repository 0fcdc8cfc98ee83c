"""Training rows for classifiers: a bounded sample of labelled documents, and a fixed share held out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 6000
LABELS = 20_000


def held_out(id_col: str) -> Column:
    """A quarter of all ids, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample(rows: DataFrame, text_col: str, limit: int = SAMPLE_ROWS, most_bytes: int | None = None) -> DataFrame:
    """At most `limit` rows and about `most_bytes` of text, the same ones whenever the same files are read.

    Each row is drawn on its own, so many copies of one text are no more likely to exceed the limit than other rows.
    Nothing is sorted or moved. The share leaves a margin of five standard deviations below the limit.
    """
    rows = rows.where(F.col(text_col).isNotNull())
    total, size = rows.agg(F.count("*"), F.sum(F.octet_length(text_col))).first() if most_bytes else (rows.count(), 0)
    if total <= limit and size <= (most_bytes or 0):
        return rows
    return rows.sample(min(max(limit - 5 * limit ** 0.5, 1) / total, most_bytes / size if size else 1), seed=7)


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int = LABELS) -> DataFrame:
    """(text, label) of at most `limit` documents that may be learned from.

    Labels are chosen before they meet their texts. There are never more than `limit` of them, so they are broadcast and
    no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out("doc_id")).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
