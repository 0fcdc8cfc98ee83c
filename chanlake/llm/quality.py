"""Text quality by naive Bayes support vectors over n-grams of words and of word shapes.

Junk shows in how words look and follow each other: tables of fragments, symbols stuck to words, shouting, one word
again and again. Spam, boilerplate and keyword lists look like any other text and show in the words themselves. So each
n-gram of shapes and each hashed word and pair of words is an indicator, scaled by how much likelier it is in good than
in poor texts; a linear hinge-loss model over the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import blocks as b
from chanlake.llm.benchmark_text import WORD_BYTES
from chanlake.llm.labelled import SAMPLE_ROWS, held_out, labelled_documents, sample
from chanlake.llm.repeated_words import word_spans
from chanlake.sources.tables import read_table

SHAPES = 18
SHAPE_GRAMS = SHAPES + SHAPES ** 2 + SHAPES ** 3
FEATURES = SHAPE_GRAMS + (1 << 18)  # the rest are hashed words and pairs of words
SAMPLE_BYTES = 32 << 20  # of text learned from, so that its n-grams fit the driver
_PLAIN = np.frombuffer(WORD_BYTES, np.uint8)
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_OTHER = ~_SYMBOL & ~_UPPER
_OTHER[48:58] = False


def word_ngrams(part: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of words, in small letters and without symbols, with the position of their text."""
    plain = _PLAIN[part]
    start, end = word_spans(plain, begins)
    names, doc = b.SpanNames(plain).of(start, end), np.searchsorted(begins, start, side="right") - 1
    pairs = b.mix(names[:-1] * np.uint64(3) + names[1:])[whole := doc[:-1] == doc[1:]]
    return np.r_[doc, doc[:-1][whole]], SHAPE_GRAMS + (np.r_[names, pairs] % np.uint64(FEATURES - SHAPE_GRAMS)).astype(np.int64)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of words (1 and 2) and of word shapes (1 to 3) in each text: positions of texts, and n-grams as numbers.

    A shape says whether a word has small letters, only capitals (two or more) or no letters, whether it has no, one or
    more symbols, and whether it repeats the word before.
    """
    docs, grams = [], []
    for i, j in b.chunks(offsets):
        part, begins = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        start, end = word_spans(part, begins)
        if not len(start):
            continue
        count = lambda kind: (lambda sums: sums[end] - sums[start])(np.r_[0, np.cumsum(kind[part], dtype=np.int32)])
        upper, symbols, small, names = count(_UPPER), count(_SYMBOL), count(_OTHER), b.SpanNames(part).of(start, end)
        doc = np.searchsorted(begins, start, side="right") - 1 + i
        letters = np.where(small > 0, 0, np.where(upper > 1, 1, np.where(upper == 1, 0, 2)))
        again = np.r_[False, (names[1:] == names[:-1]) & (doc[1:] == doc[:-1])]
        shape, base = letters * 6 + np.minimum(symbols, 2) * 2 + again, 0
        gram, found = np.zeros(len(shape), np.int64), []
        for n in range(3):
            gram = gram[:len(shape) - n] * SHAPES + shape[n:]
            whole = doc[:len(gram)] == doc[n:]
            found.append(doc[:len(gram)][whole] * FEATURES + base + gram[whole])
            base += SHAPES ** (n + 1)
        doc, gram = word_ngrams(part, begins)
        every = np.sort(np.concatenate([*found, (doc + i) * FEATURES + gram]))
        every = every[b.first_of_runs(every)]
        docs.append(every // FEATURES)
        grams.append(every % FEATURES)
    return (np.concatenate(docs), np.concatenate(grams)) if docs else (np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class QualityModel:
    ratio: np.ndarray  # log-count ratio of each n-gram
    weight: np.ndarray
    bias: float
    slope: float = 1.0  # from margins to log odds
    shift: float = 0.0

    def margins(self, docs: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
        size = np.sqrt(np.bincount(docs, self.ratio[grams] ** 2, n)) + 1e-9
        return np.bincount(docs, (self.ratio * self.weight)[grams], n) / size + self.bias

    def scores(self, docs: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(docs, grams, n) + self.shift, -30, 30)))


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> QualityModel:
    """`texts` has the distinct n-grams of each text. One text in five only sets the scale of the scores."""
    sign, tune = np.where(labels > 0, 1.0, -1.0), np.arange(len(texts)) % 5 == 4
    learn = np.flatnonzero(~tune)
    counts = {s: 1 + np.bincount(np.concatenate([np.zeros(0, np.int64), *(texts[i] for i in learn if sign[i] == s)]), minlength=FEATURES) for s in (1.0, -1.0)}
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    ratio[counts[1.0] + counts[-1.0] == 2] = 0  # never seen, so no evidence
    model, alpha, rng = QualityModel(ratio, np.zeros(FEATURES), 0.0), np.zeros(len(texts)), np.random.default_rng(seed)
    rows = [ratio[x] / (np.linalg.norm(ratio[x]) + 1e-9) for x in texts]
    for _ in range(epochs):
        for i in rng.permutation(learn):
            gradient = sign[i] * (model.weight[texts[i]] @ rows[i] + model.bias) - 1
            new = min(max(alpha[i] - gradient / (rows[i] @ rows[i] + 1), 0), cost)
            if new != alpha[i]:
                model.weight[texts[i]] += (new - alpha[i]) * sign[i] * rows[i]
                model.bias += (new - alpha[i]) * sign[i]
                alpha[i] = new
    margin = np.array([model.weight[x] @ r + model.bias for x, r in zip(texts, rows)])
    use = tune if len(set(sign[tune])) == 2 else np.ones(len(texts), bool)
    for _ in range(3000):  # logistic scale; the penalty keeps it finite for classes that part cleanly
        off = 1 / (1 + np.exp(-np.clip(model.slope * margin[use] + model.shift, -30, 30))) - (sign[use] > 0)
        model.slope -= 0.5 * ((off * margin[use]).mean() + 0.002 * model.slope)
        model.shift -= 0.5 * off.mean()
    return model


def train_quality_model(rows: DataFrame, text_col: str = "text", label_col: str = "label", limit: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from about `limit` labelled rows (label 1: good) at most, fewer if they are long; None if they lack one of the classes."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            docs, found = ngrams(*b.text_column(table))
            cuts = np.searchsorted(docs[order := np.argsort(docs, kind="stable")], np.arange(len(batch) + 1))
            yield pa.record_batch({"grams": pa.array([found[order[s:e]].astype(np.int32).tobytes() for s, e in zip(cuts[:-1], cuts[1:])], pa.binary()), "label": batch.column(1)})

    some = sample(rows.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null"), "text", limit, SAMPLE_BYTES)
    found = some.mapInArrow(grams, "grams binary, label int").collect()
    labels = np.array([r.label for r in found])
    return fit([np.frombuffer(r.grams, np.int32) for r in found], labels) if len(set(labels > 0)) == 2 else None


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and score, the probability that its text is good.

    Null and empty texts have no n-grams and get the score of the model's bias; without a model every score is 0.5.
    Every row gives a row. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ngrams(*b.text_column(pa.Table.from_batches([batch])))
            scores = shared.value.scores(*found, len(batch)) if shared.value else np.full(len(batch), 0.5)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of `documents`, learned from `labels`; a quarter of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality_model(labelled_documents(docs, read_table(spark, tables_dir, "labels"), "quality"))
    out = score_quality(docs, model)
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
