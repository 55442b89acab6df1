"""Quality scores from a regularised quadratic discriminant.

Every text is described by a few statistics of its bytes, words and lines.
Good and bad documents each get a mean and a covariance, shrunk towards a
multiple of the identity so that statistics that hardly vary within a class
cannot blow up; a score is the difference of the two Gaussian log densities
(Mahalanobis distances from cached Cholesky factors) plus the log prior odds,
through the logistic function.

Fitting needs only per-class counts, sums and cross products, which tasks add
up for their rows, so all labelled rows take part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text_arrays import SPACED, Fingerprints, slices
from adlens.session import materialize
from adlens.sources.tables import read_table

SHRINKAGE = 0.2
ACCEPT_SCORE = 0.3
FEATURES = ("words", "word_bytes", "capitals", "digits", "signs", "other_ascii_marks", "repeated_words",
            "same_word_again", "line_words")

_codes = np.arange(256)
_letters = lambda a, b: (_codes >= ord(a)) & (_codes <= ord(b))
_CAPITALS, _DIGITS = _letters("A", "Z"), _letters("0", "9")
_SENTENCE = np.isin(_codes, [ord(c) for c in ".,;:'\"-()?"])
_SIGNS = (_codes > 0x20) & (_codes < 0x7F) & ~(_CAPITALS | _DIGITS | _letters("a", "z") | _SENTENCE)


def _distinct(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Distinct keys of each row (44 bits of a fingerprint tell them apart)."""
    packed = np.sort(row.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20))
    new = np.ones(len(packed), bool)
    new[1:] = packed[1:] != packed[:-1]
    return np.bincount((packed[new] >> np.uint64(44)).astype(np.int64), minlength=rows)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; shares are taken to logarithms.  A
    null text counts as empty, whose statistics are those of no words."""
    out = [np.zeros((0, len(FEATURES)))]
    for s in slices(texts):
        sizes = np.diff(s.offsets)
        total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][s.offsets])
        start, end, first = s.words(SPACED)
        words = np.diff(first)
        h, row = Fingerprints(s.data).spans(start, end), np.repeat(np.arange(s.rows), words)
        again = np.zeros(len(h), bool)
        again[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
        lines = total(s.data == 0x0A) + 1
        n, w = np.maximum(sizes, 1), np.maximum(words, 1)
        share = lambda part, whole, usual=50: np.log((part + 1) / (whole + usual))  # steady in short texts
        out.append(np.stack([
            np.log1p(words), np.log(n / w), share(total(_CAPITALS[s.data]), n), share(total(_DIGITS[s.data]), n),
            share(total(_SIGNS[s.data]), n), share(total(_SENTENCE[s.data]), n),
            share(words - _distinct(h, row, s.rows), w, 100), share(np.bincount(row[again], minlength=s.rows), w),
            np.log(w / lines)], axis=1))
    return np.concatenate(out)


@dataclass
class Discriminant:
    """A fitted model; ``score`` is the probability of a good document."""

    means: np.ndarray
    whiten: np.ndarray  # inverse Cholesky factors of the two covariances
    log_odds: float  # prior, with the determinants

    @classmethod
    def fit(cls, count: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """From each class's (bad, good) number of rows, sums and cross products.

        With fewer than two rows in a class nothing can be told apart: every
        text then scores 0.5.
        """
        if (count < 2).any():
            return cls(np.zeros_like(sums), np.zeros_like(products), 0.0)
        means = sums / count[:, None]
        covariances = products / count[:, None, None] - means[:, :, None] * means[:, None, :]
        spread = np.sqrt(np.einsum("kii->ki", covariances).mean(axis=0)) + 1e-9
        scale = spread[:, None] * spread
        size = len(spread)
        shrunk = [scale * ((1 - shrinkage) * c / scale + shrinkage * np.trace(c / scale) / size * np.eye(size)
                           + 1e-9 * np.eye(size)) for c in covariances]
        factors = [np.linalg.cholesky(c) for c in shrunk]
        half_dets = [np.log(np.diag(f)).sum() for f in factors]
        return cls(means, np.array([np.linalg.inv(f) for f in factors]),
                   float(np.log(count[1] / count[0]) + half_dets[0] - half_dets[1]))

    def score(self, x: np.ndarray) -> np.ndarray:
        bad, good = (((x - m) @ w.T) ** 2 for m, w in zip(self.means, self.whiten))
        return 1 / (1 + np.exp(-np.clip((bad.sum(1) - good.sum(1)) / 2 + self.log_odds, -700, 700)))


def with_statistics(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, x): the statistics of every text."""

    def run(batches):
        for batch in batches:
            x = text_statistics(batch.column(1))
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["doc", "x"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc {kind}, x array<double>")


def is_held_out(doc_id) -> F.Column:
    """One document in five, by the checksum of its id; never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality",
                shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from every labelled document that is not held out.

    Labels other than 0 and 1 and labels without an id are left out; repeated
    label rows count once.
    """
    known = labels.select(F.col(doc_id).alias("doc"), F.col(quality).alias("good")).where("good in (0, 1)").distinct()
    learned = statistics.where(~is_held_out("doc")).join(known, "doc")
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = F.col("x")
    rows = learned.groupBy("good").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x[i]) for i in range(size)]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    count, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for r in rows:
        count[r.good], sums[r.good] = r.n, r.sums
        for (i, j), value in zip(pairs, r.products):
            products[r.good, i, j] = products[r.good, j, i] = value
    return Discriminant.fit(count, sums, products, shrinkage)


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """(doc, score) for every row of statistics."""

    def run(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc", "score"])

    return statistics.select("doc", "x").mapInArrow(run, f"doc {statistics.schema['doc'].dataType.simpleString()}, score double")


def keep_good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        accept: float = ACCEPT_SCORE) -> DataFrame:
    """The documents that score at least ``accept``, columns as they came.

    Null and empty texts score as texts without words; an empty table stays
    empty, and without labels of both kinds every document is kept.
    """
    model = fit_quality(materialize(with_statistics(docs, doc_id, text)), labels, doc_id)
    at = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(at))) >= accept))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its score, whether it was held out from learning, and the
    verdict (1: keep)."""
    statistics = materialize(with_statistics(read_table(spark, tables_dir, "documents"), "doc_id", "text"))
    scores = score_quality(statistics, fit_quality(statistics, read_table(spark, tables_dir, "labels")))
    return scores.select(F.col("doc").alias("doc_id"), is_held_out("doc").alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
