"""Removes lines that repeat, in windows of three, what stood earlier in the corpus. DataFrame functions only.

Single lines repeat by chance; three in a row hardly do. Each document hashes its windows of consecutive lines in
place. Repeats inside a document are found there. For repeats across documents only hashes are shuffled, and their
smallest and largest documents are aggregated before the hashes that have two are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.tables import read_table


def lines_of(text: Column | str) -> Column:
    return F.split(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3,
                        counts_col: str | None = None) -> DataFrame:
    """The same rows and columns, with the lines gone that a repeated window covers.

    A window is `window` consecutive lines that are not blank. It repeats if it stood in a document with a smaller id or
    earlier in the same document. Blank lines go only between the lines of one window. Null texts, and texts with fewer lines, stay as they are; if every
    line goes, an empty text is left. Rows with equal id and text count as one document and keep the same lines; rows
    that share only their id do not remove lines from each other. Rows with a null id lose what any row with an id has.
    `counts_col` names a further column with n_lines and n_removed; without it no name can clash.
    """
    own = docs.columns
    text, doc = F.col(text_col).cast("string"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    filled = F.filter(F.transform(lines_of(text), lambda x, i: F.struct(x.alias("line"), i.alias("at"))), lambda x: F.trim(x["line"]) != "")
    # Hashing comes first, so what is exploded and shuffled below holds no text.
    base = docs.select(doc.alias("doc"), F.xxhash64(text).alias("body"), 
                       F.transform(filled, lambda x: F.struct(F.xxhash64(x["line"]).alias("name"), x["at"].alias("at"))).alias("lines"))
    name = lambda i: F.xxhash64(*[F.get("lines", i + F.lit(k))["name"] for k in range(window)])
    starts = F.when(F.size("lines") >= window, F.sequence(F.lit(0), F.size("lines") - window)).otherwise(F.array().cast("array<int>"))
    windows = base.select("doc", "body", F.array_sort(F.transform(starts, lambda i: F.struct(
        name(i).alias("name"), F.get("lines", i)["at"].alias("at"), F.get("lines", i + F.lit(window - 1))["at"].alias("to")))).alias("w"))
    marked = windows.select("doc", "body", F.explode(F.transform("w", lambda x, i: F.struct(
        x["name"].alias("name"), x["at"].alias("at"), x["to"].alias("to"), F.coalesce(F.get(F.col("w"), i - 1)["name"] == x["name"], F.lit(False)).alias("again")))).alias("x"))
    marked = marked.select("doc", "body", "x.*")
    shared = marked.where("not again").groupBy("name").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    late = marked.join(shared.select("name", "first"), "name").where("doc > first").select("doc", "body", "at", "to")
    gone = late.union(marked.where("again").select("doc", "body", "at", "to")).groupBy("doc", "body").agg(F.collect_set(F.struct("at", "to")).alias("spans"))

    covered = F.array_distinct(F.flatten(F.transform("__gone.spans", lambda s: F.sequence(s["at"], s["to"]))))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("__row"), doc.alias("__doc"), F.xxhash64(text).alias("__body"))
    joined = row.join(gone.alias("__gone"), (F.col("__doc") == F.col("__gone.doc")) & (F.col("__body") == F.col("__gone.body")), "left")
    lines = joined.withColumn("__lines", lines_of(F.col("__row").getField(text_col).cast("string"))).withColumn("__out", covered)
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__out")
    kept = F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n")
    new = F.when(F.col("__out").isNull(), F.col("__row").getField(text_col)).otherwise(kept)
    out = [(new if c == text_col else F.col("__row").getField(c)).alias(c) for c in own]
    if counts_col:
        out.append(F.struct(F.size("__lines").cast("long").alias("n_lines"), F.coalesce(F.size("__out"), F.lit(0)).cast("long").alias("n_removed")).alias(counts_col))
    return lines.select(*out)


def repeated_line_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole `documents` without repeated three-line windows; line counts and a digest of what is kept."""
    out = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), counts_col="lines")
    return out.select("doc_id", "lines.n_lines", "lines.n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
