"""Language identification with a small convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.labelled import SAMPLE_ROWS, held_out, sample
from chanlake.sources.tables import read_table

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
_LETTER = re.compile(r"[^\W\d_]")


def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of WINDOW bytes; the last row ends with the text, a short text with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) <= WINDOW:
        return np.r_[data, np.zeros(WINDOW - len(data), np.uint8)][None, :]
    whole = data[:len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return whole if len(data) % WINDOW == 0 else np.concatenate([whole, data[None, -WINDOW:]])


class ByteNetwork:
    """Filters of several widths slide over a window, each keeps its largest response, and a softmax names the language.

    A filter of width w is w tables with a value for each byte, so a response is a sum of w look-ups.
    """

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, and where it lies."""
        best, at = [], []
        for table in self.tables:
            n = WINDOW - len(table) + 1
            response = table[0][x[:, :n]]
            for k in range(1, len(table)):
                response += table[k][x[:, k:k + n]]
            at.append(response.argmax(1) if self.training else np.zeros(0, int))
            best.append(response.max(1))
        return np.concatenate([*best, np.ones((len(x), 1), np.float32)], 1), at

    training = False

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = np.maximum(self.pooled(x)[0], 0) @ self.out
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
        """Adam on the cross entropy."""
        rng, self.training = np.random.default_rng(seed), True
        weights = [*self.tables, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            some = rng.integers(0, len(x), batch)
            pooled, at = self.pooled(x[some])
            active = np.maximum(pooled, 0)
            scores = active @ self.out
            p = np.exp(scores - scores.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(batch), y[some]] -= 1
            p /= batch
            back = (p @ self.out.T) * (pooled > 0)
            slopes = []
            for i, table in enumerate(self.tables):
                slope, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(table)):
                    np.add.at(slope[k], (x[some][np.arange(batch)[:, None], at[i] + k], np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes.append(active.T @ p + 1e-4 * self.out)
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        self.training = False
        return self


def train_language_model(rows: DataFrame, text_col: str = "text", lang_col: str = "lang", limit: int = SAMPLE_ROWS, per_text: int = 4) -> ByteNetwork | None:
    """Learn from at most `limit` labelled rows, with up to `per_text` windows spread over each text; None without any."""
    found = sample(rows.where(F.col(lang_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")), "text", limit)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [(w[np.unique(np.linspace(0, len(w) - 1, per_text).astype(int))], lang) for text, lang in zip(batch.column(0), batch.column(1).to_pylist())
                 if _LETTER.search(text.as_py()) for w in [windows_of(text.as_py())]]
            yield pa.record_batch({"x": pa.array([w.tobytes() for w, _ in x], pa.binary()), "lang": pa.array([lang for _, lang in x], pa.string())})

    rows = found.mapInArrow(cut, "x binary, lang string").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    x = [np.frombuffer(r.x, np.uint8).reshape(-1, WINDOW) for r in rows]
    return ByteNetwork(languages).fit(np.concatenate(x), np.repeat([languages.index(r.lang) for r in rows], [len(w) for w in x]))


def identify_languages(docs: DataFrame, model: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, lang_pred and score, the mean probability of that language over all windows of the text.

    A text that is null or has no letter, and every text if nothing was learned, is `und` with score 0. Every row gives
    a row. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if net is None or text is None or not _LETTER.search(text):
                    names.append("und")
                    scores.append(0.0)
                    continue
                x = windows_of(text)
                parts = [net.log_probabilities(x[i:i + 64]) for i in range(0, len(x), 64)]
                best = int(sum(p.sum(0) for p in parts).argmax())
                names.append(net.languages[best])
                scores.append(min(1.0, float(sum(np.exp(p[:, best]).sum() for p in parts)) / len(x)))
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of `documents`; a quarter of the ids is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
