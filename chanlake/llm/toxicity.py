"""Toxic passages tagged word by word with a linear-chain conditional random field.

Only whole documents carry labels, so word labels come from them: beginnings of words that are far more frequent in
toxic documents form a lexicon, and its words in toxic documents count as toxic. The field learns from these sequences
how much each strength of evidence and each neighbour's tag says. Forward-backward marginals then give every suspicious
word its probability; together they give the document's score, and the likely ones are the offending passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.benchmark_text import WORD_BYTES
from chanlake.llm.components import saved
from chanlake.llm.labelled import held_out, labelled_documents, sample
from chanlake.sources.tables import read_table

HEAD, LONGEST = 4, 8  # bytes of the word beginnings in the lexicon; shorter words stand there whole
EVIDENCE = (2.0, 3.0, 4.0, 5.0)  # log odds at which a stronger feature begins; feature 0 is any other word
OFTEN, FEW = 0.03, 5  # share of toxic texts from which the lowest log odds suffice, and texts that suffice for clearer words
NEAR = 2  # neutral words on either side of a suspicious one that belong to its sequence
STRETCH = 24
_WORD = re.compile(rb"[^ ]+")
# A character of a script without spaces between words, in UTF-8: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
_CLOSE = rb"(?:(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xe3[\x81-\x83\x90-\xbf]|[\xe4-\xe9].).)"
_CLOSE_CHARACTER = re.compile(_CLOSE, re.DOTALL)
_CLOSE_OR_WORD = re.compile(rb"(?=(%b{1,2}))%b|(?:(?!%b)[^ ])+" % (_CLOSE, _CLOSE, _CLOSE), re.DOTALL)


def word_places(data: bytes) -> list[tuple[int, int]]:
    """Where the words begin and end. In scripts without spaces, each character and the next one are a word."""
    if data.isascii() or not _CLOSE_CHARACTER.search(data):
        return [m.span() for m in _WORD.finditer(data)]
    return [m.span(m.lastindex or 0) for m in _CLOSE_OR_WORD.finditer(data)]


def words_of(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace").translate(WORD_BYTES)
    if data.isascii() or not _CLOSE_CHARACTER.search(data):
        return data.split()
    return [data[start:end] for start, end in word_places(data)]


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, int]
    emit: np.ndarray = field(default_factory=lambda: np.zeros((len(EVIDENCE) + 1, 2)))
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        self.heads = {x[:HEAD] for x in self.lexicon}

    def features(self, words: list[bytes]) -> dict[int, int]:
        """Feature of each word that begins like one of the lexicon, by position."""
        heads, known = self.heads, self.lexicon
        return {i: found for i, w in enumerate(words) if w[:HEAD] in heads
                if (found := max(known.get(w[:n], 0) for n in range(HEAD, LONGEST + 1)))}

    def marginals(self, seen: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag, and of each pair of neighbouring tags summed over all, for padded sequences."""
        emit, step = np.exp(self.emit)[seen], np.exp(self.step)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        forward[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, seen.shape[1]):
            now = np.where(inside[:, t, None], (forward[:, t - 1] @ step) * emit[:, t], forward[:, t - 1])
            forward[:, t] = now / now.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(seen.shape[1] - 2, -1, -1):
            ahead = emit[:, t + 1] * backward[:, t + 1]
            now = np.where(inside[:, t + 1, None], ahead @ step.T, backward[:, t + 1])
            both = forward[:, t, :, None] * step * ahead[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True))[inside[:, t + 1]].sum(0)
            backward[:, t] = now / now.sum(1, keepdims=True)
        tags = forward * backward
        return tags / tags.sum(2, keepdims=True), pairs

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """Probability that the text is toxic, and the character spans of words that probably are.

        Without any suspicious word it is 0, however many labels are toxic: a high share of them alone condemns no text.
        """
        found = self.features(words_of(text or ""))
        if not found:
            return 0.0, []
        at, seen, inside = sequences(found)
        toxic = self.marginals(seen, inside)[0][:, :, 1]
        total, spans = float(toxic[inside].sum()), []
        bad = set(at[inside & (toxic >= 0.5)].tolist())
        raw = (text or "").encode("utf-8", "replace")
        last = chars = 0
        for i, (start, end) in enumerate(word_places(raw.translate(WORD_BYTES))) if bad else ():
            if i in bad:
                chars, last = chars + len(raw[last:start].decode("utf-8", "replace")), start
                spans.append((chars, chars + len(raw[start:end].decode("utf-8", "replace"))))
        return 1 / (1 + float(np.exp(-np.clip(self.slope * np.log1p(total) + self.shift, -30, 30)))), spans


def sequences(found: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suspicious words with their neighbours as padded rows: word positions, features, and which cells are words.

    Words farther away are left out: nothing speaks for a toxic tag there.
    """
    places = np.fromiter(found, np.int64, len(found))
    near = np.unique((places[:, None] + np.arange(-NEAR, NEAR + 1)).ravel())
    near = near[near >= 0]
    new = np.r_[True, np.diff(near) > 1]
    start = np.flatnonzero(new)
    offset = np.arange(len(near)) - start[np.cumsum(new) - 1]
    row, column = np.cumsum(new | (offset % STRETCH == 0)) - 1, offset % STRETCH
    at = np.full((row[-1] + 1, column.max() + 1), -1)
    at[row, column] = near
    seen = np.zeros_like(at)
    seen[row, column] = [found.get(i, 0) for i in near.tolist()]
    return at, seen, at >= 0


def learn_lexicon(rows: DataFrame) -> dict[bytes, int]:
    """Word beginnings and short words with their strength of evidence, from (text, label) rows; counted in Spark.

    A word in few of the toxic texts counts as well, but must be rarer in clean ones, as chance alone makes some differ.
    """

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(words_of(text.as_py()))
                found = list({w[:n] for w in words for n in range(min(HEAD, len(w)), min(LONGEST, len(w)) + 1)}) + [b""]
                yield pa.record_batch({"start": pa.array(found, pa.binary()), "label": pa.array([label] * len(found), pa.int32())})

    counts = rows.mapInArrow(beginnings, "start binary, label int").groupBy("start").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    total = counts.where(F.length("start") == 0).first()
    if not total or not total.toxic or not total.clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("clean") + 0.5) / (total.clean + 1))
    often = max(3, OFTEN * total.toxic)
    least = F.when(F.col("toxic") >= often, EVIDENCE[0]).otherwise(EVIDENCE[1])
    rows = counts.where((F.length("start") > 0) & (F.col("toxic") >= min(FEW, often))).withColumn("odds", odds).where(F.col("odds") >= least).collect()
    return {bytes(r.start): int(np.searchsorted(EVIDENCE, r.odds, side="right")) for r in rows}


def train_toxicity_model(rows: DataFrame, text_col: str = "text", label_col: str = "label", limit: int = 20_000, steps: int = 80) -> ToxicityModel:
    """Learn from at most `limit` labelled rows (label 1: toxic). If they give no lexicon, every text scores 0."""
    some = rows.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    some = saved(sample(some, "text", limit), "labelled-texts")
    model = ToxicityModel(learn_lexicon(some))
    if not model.lexicon:
        return model

    def suspicious(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(words_of(x.as_py())) for x in batch.column(0)]
            yield pa.record_batch({"at": pa.array([list(x) for x in found], pa.list_(pa.int64())), "feature": pa.array([list(x.values()) for x in found], pa.list_(pa.int64())),
                                   "label": batch.column(1)})

    docs = some.mapInArrow(suspicious, "at array<long>, feature array<long>, label int").collect()
    parts = [(sequences(dict(zip(r.at, r.feature))), r.label, i) for i, r in enumerate(docs) if r.at]
    seen, inside = (np.zeros((sum(len(p[0][0]) for p in parts), STRETCH), t) for t in (np.int64, bool))
    label, doc, n = np.zeros(len(seen), int), np.zeros(len(seen), int), 0
    for (_, s, k), y, i in parts:
        seen[n:n + len(s), :s.shape[1]], inside[n:n + len(s), :s.shape[1]], label[n:n + len(s)], doc[n:n + len(s)] = s, k, y, i
        n += len(s)
    width = int(inside.sum(1).max())
    seen, inside = seen[:, :width], inside[:, :width]
    tags = ((seen > 0) & (label[:, None] > 0)).astype(int)
    eye, follows = np.eye(2), inside[:, 1:]
    wanted_pairs = np.einsum("ni,nj->ij", eye[tags[:, :-1][follows]], eye[tags[:, 1:][follows]])
    for _ in range(steps):  # the gradient is what was seen less what the model expects
        found, pairs = model.marginals(seen, inside)
        gap = np.zeros_like(model.emit)
        np.add.at(gap, seen[inside], eye[tags][inside] - found[inside])
        size = np.maximum(1, np.bincount(seen[inside], minlength=len(gap)))[:, None]
        model.emit += 2 * gap / size - 0.002 * model.emit
        model.step += 2 * (wanted_pairs - pairs) / max(1, follows.sum()) - 0.002 * model.step
    total = np.log1p(np.bincount(doc, (model.marginals(seen, inside)[0][:, :, 1] * inside).sum(1), len(docs)))
    truth = np.array([r.label > 0 for r in docs])
    for _ in range(4000):
        off = 1 / (1 + np.exp(-np.clip(model.slope * total + model.shift, -30, 30))) - truth
        model.slope -= (off * total).mean() + 0.0005 * model.slope
        model.shift -= off.mean()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, score (probability that it is toxic) and spans (start and end character of toxic words).

    Texts without suspicious words, such as null and empty ones, score 0. Every row gives a row.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(x.as_py()) for x in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array([x for x, _ in found], pa.float64()),
                                   "spans": pa.array([[{"start": s, "end": e} for s, e in x] for _, x in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def toxicity_of(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The same score as a column, for filters that keep all other columns."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: shared.value.score(x)[0]).astype(float)

    return score(F.coalesce(text.cast("string"), F.lit("")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of `documents`, learned from `labels`; a quarter of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity_model(labelled_documents(docs, read_table(spark, tables_dir, "labels"), "toxic"))
    out = score_toxicity(docs, model)
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
