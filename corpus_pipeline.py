"""Prepares a folder's `documents` for training, in five stages that each work on what the one before has kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last keep the columns of `documents`;
the last one gives the packed pieces. `run` applies them in order and writes each result to the shared folder, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.benchmark_text import benchmark_free
from chanlake.llm.components import saved
from chanlake.llm.labelled import labelled_documents
from chanlake.llm.packing import pack_documents
from chanlake.llm.repeated_lines import drop_repeated_lines
from chanlake.llm.simhash import near_duplicates
from chanlake.llm.toxicity import toxicity_of, train_toxicity_model
from chanlake.sources.tables import read_table

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from `labels`, scores at 0.3 or more go; none if nothing could be learned."""
    model = train_toxicity_model(labelled_documents(docs, read_table(spark, tables_dir, "labels"), "toxic"))
    if not model.lexicon:
        return docs
    return docs.where(toxicity_of(F.col("text"), model, spark) < TOXIC)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines in repeated three-line windows go, and documents of which nothing is left."""
    counts = "line_counts" + "_" * max(map(len, docs.columns))  # longer than any column, so never one of them
    out = drop_repeated_lines(docs, counts_col=counts)
    out = out.where((F.col(counts)["n_removed"] == 0) | (F.trim("text") != ""))
    changed = F.when(F.col(counts)["n_removed"] > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    later = near_duplicates(docs).where(F.col("doc_id") > F.col("component_id")).select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents go if benchmark passages cover a twentieth of their words; the others lose passages of 13 words or more."""
    found = "benchmark_free" + "_" * max(map(len, docs.columns))  # longer than any column, so never one of them
    out = docs.withColumn(found, benchmark_free(F.col("text"), read_table(spark, tables_dir, "benchmark"))).where(~F.col(found)["contaminated"])
    cut, left = F.col(found)["n_removed"] > 0, F.col(found)["text"]
    changed = {"text": left, "n_chars": F.length(left).cast(docs.schema["n_chars"].dataType)}
    return out.withColumns({c: F.when(cut, x).otherwise(F.col(c)) for c, x in changed.items()}).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as pieces of sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
