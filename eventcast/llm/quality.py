"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents gets a mean and a covariance of transformed statistics. The
covariance is shrunk towards the pooled one and its diagonal, so that few labels suffice. A
document's score is the posterior of class 1: the difference of two Gaussian log-densities, each
from a Mahalanobis distance under a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.llm.shingles import hash_powers, row_chunks, string_buffers, word_hashes
from eventcast.llm.token_ids import text_batches

STATISTICS = (
    "words", "bytes per word", "capitals", "digits", "other signs", "full stops and commas", "words per line",
    "repeated neighbours", "distinct words", "distinct word pairs",
)
TO_POOLED = 0.1
TO_DIAGONAL = 0.05
FLOOR = 1e-4

_CAPITAL, _FIGURE, _MARK, _STOP, _LINE, _SOLID = (np.zeros(256, bool) for _ in range(6))
_CAPITAL[ord("A") : ord("Z") + 1] = True
_FIGURE[ord("0") : ord("9") + 1] = True
_MARK[[*b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"]] = True
_STOP[[*b".,"]] = True
_LINE[ord("\n")] = True
_SOLID[0x21:] = True


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text, on scales where good documents are roughly Gaussian."""
    raw, bounds = string_buffers(texts)
    chunks, out = list(row_chunks(bounds)), []
    powers, inverses = hash_powers(bounds, chunks)
    for first, last in chunks:
        own = bounds[first : last + 1] - bounds[first]
        text = raw[bounds[first] : bounds[last]]
        words, at = word_hashes(text, own, powers, inverses)
        totals = [np.diff(np.concatenate([[0], np.cumsum(k[text])])[own]) for k in (_SOLID, _CAPITAL, _FIGURE, _MARK, _STOP, _LINE)]
        solid, capital, figure, mark, stop, line = totals
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
        pairs = words[:-1] * np.uint64(3) + words[1:]
        spans = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
        single = np.array([len(np.unique(words[a:b])) for a, b in spans])
        double = np.array([len(np.unique(pairs[a : b - 1])) if b - a > 1 else 1 for a, b in spans])
        n = np.diff(at)
        some, size = np.maximum(n, 1), np.maximum(solid, 1)
        out.append(
            np.stack(
                [
                    np.log1p(n), np.log1p(solid / some), np.sqrt(capital / size), np.sqrt(figure / size), np.sqrt(mark / size),
                    np.sqrt(stop / some), np.log1p(n / (line + 1)), np.sqrt(np.maximum(same[at[1:]] - same[at[:-1]], 0) / (some + 10)),
                    np.log((single + 1) / (some + 1)) / np.log(some + 2), np.log((double + 10) / np.maximum(n + 9, 11)),
                ],
                1,
            )
        )
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors, and log-priors less half the log-determinants."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    share: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1; the share of class 1 alone if a class had no labels."""
        if not len(self.means):
            return np.full(len(rows), self.share)
        density = [o - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_moments(moments: dict[int, np.ndarray]) -> Discriminant:
    """Discriminant from each class's sums of products of [1, statistics]."""
    counts = np.array([moments[c][0, 0] if c in moments else 0 for c in (0, 1)])
    share = float((counts[1] + 1) / (counts.sum() + 2))
    if not counts.all():
        return Discriminant(np.zeros((0, 0)), np.zeros((0, 0, 0)), np.zeros(0), share)
    means = [moments[c][0, 1:] / counts[c] for c in (0, 1)]
    scatter = [moments[c][1:, 1:] / counts[c] - np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = (counts[0] * scatter[0] + counts[1] * scatter[1]) / counts.sum()
    factors, offsets = [], []
    for c in (0, 1):
        mixed = (1 - TO_POOLED) * scatter[c] + TO_POOLED * pooled
        mixed = (1 - TO_DIAGONAL) * mixed + np.diag(TO_DIAGONAL * np.diag(mixed) + FLOOR)
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(counts[c] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(np.stack(means), np.stack(factors), np.array(offsets), share)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        rows = document_statistics(batch.column(1))
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "statistics"])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of [1, statistics] in a task, by class."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = np.array(batch.column("statistics").flatten()).reshape(batch.num_rows, -1)
        rows, label = np.column_stack([np.ones(len(rows)), rows]), np.array(batch.column("label"))
        for c in np.unique(label):
            sums[c] = sums.get(c, 0) + rows[label == c].T @ rows[label == c]
    for c, total in sums.items():
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), c), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["label", "i", "j", "total"])


def describe(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, statistics) for every row."""
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string")).mapInArrow(_describe, "id long, statistics array<double>")


def fit(described: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the rows of `described` whose id has a 0 or 1 in labels (id, label)."""
    known = described.join(labels.where("label in (0, 1)").select("id", F.col("label").cast("int")), "id").select("label", "statistics")
    size = len(STATISTICS) + 1
    moments: dict[int, np.ndarray] = {}
    for r in known.mapInArrow(_products, "label int, i int, j int, total double").groupBy("label", "i", "j").agg(F.sum("total").alias("total")).collect():
        moments.setdefault(r["label"], np.zeros((size, size)))[r["i"], r["j"]] = r["total"]
    return fit_moments(moments)


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """(id, score): the probability of label 1 for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("statistics").flatten()).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(rows))], ["id", "score"])

    return described.mapInArrow(run, "id long, score double")
