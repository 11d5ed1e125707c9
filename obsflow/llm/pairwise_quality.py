"""Document quality learnt from preferences between documents.

A Bradley-Terry model scores a document by a weighted sum of its measures;
the chance that one document is preferred to another is the logistic function
of the difference of their scores.  The cut between good and poor documents
is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm import text_batches as tb

#: A score from here on means good.
CUT = 0.3


def _distinct(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Distinct values in each row."""
    keys = tb.mix(values + tb.mix(rows.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(rows[first], minlength=n_rows)


def measures(hasher: tb.RangeHash, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures for each text: lengths, character classes, repetition."""
    n_rows = len(offsets) - 1

    def count(inside: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(inside[data])])
        return np.diff(sums[offsets]).astype(float)

    sums = hasher.sums(data)
    starts, ends, firsts = tb.words(data, offsets, tb.not_space())
    hashes = hasher.ranges(sums, starts, ends)
    n_words = np.diff(firsts).astype(float)
    word_rows = np.repeat(np.arange(n_rows), np.diff(firsts))
    runs, run_rows = tb.shingles(hashes, firsts, 5)
    line_starts, line_ends, line_firsts = tb.words(data, offsets, ~tb.byte_class((0x0A, 0x0A)))
    line_rows = np.repeat(np.arange(n_rows), np.diff(line_firsts))
    lines = hasher.ranges(sums, line_starts, line_ends)

    chars = np.maximum(count(tb.not_space()), 1)
    per_word = np.maximum(n_words, 1)
    n_runs = np.maximum(np.bincount(run_rows, minlength=n_rows), 1)
    n_lines = np.maximum(np.diff(line_firsts), 1)
    letters = np.maximum(count(tb.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))), 1)
    marks = tb.byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
    plain = tb.byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x27, 0x27), (0x3B, 0x3B))
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_words) ** 2 / 10,
            np.minimum(chars / per_word, 30) / 10,
            letters / chars,
            count(tb.byte_class((0x41, 0x5A))) / letters,
            count(tb.byte_class((0x30, 0x39))) / chars,
            np.minimum(count(marks & ~plain) / per_word, 3),
            np.minimum(count(tb.byte_class((0x7C, 0x7C))) / per_word, 1),
            _distinct(hashes, word_rows, n_rows) / per_word,
            _distinct(runs, run_rows, n_rows) / n_runs,
            _distinct(lines, line_rows, n_rows) / n_lines,
            np.minimum(n_lines / per_word, 1),
        ]
    )


@dataclass(frozen=True)
class RankingModel:
    """Weights over standardised measures, and the raw score at the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; :data:`CUT` is where good documents begin."""
        raw = ((x - self.mean) / self.scale).clip(-8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-raw.clip(-35, 35)) * (1 / CUT - 1))


def fit(x: np.ndarray, good: np.ndarray, pairs: int = 50_000, ridge: float = 1e-3) -> RankingModel:
    """Learn from ``pairs`` random preferences of a good over a poor document.

    Labels of one kind alone state no preference; every document then scores
    just as that kind would.
    """
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    scale = np.maximum(x.std(axis=0), 1e-6) if len(x) else np.ones(x.shape[1])
    weights = np.zeros(x.shape[1])
    if good.all() or not good.any():
        return RankingModel(mean, scale, weights, 0.0 if good.all() else 1.0)
    z = ((x - mean) / scale).clip(-8, 8)
    draw = np.random.default_rng(0)
    preferred, other = draw.choice(z[good], pairs), draw.choice(z[~good], pairs)
    difference = preferred - other
    for _ in range(30):  # Newton steps on the mean logistic loss
        p = 1 / (1 + np.exp(-(difference @ weights).clip(-35, 35)))
        gradient = difference.T @ (p - 1) / pairs + ridge * weights
        curvature = (difference * (p * (1 - p))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curvature + ridge * np.eye(len(weights)), gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return RankingModel(mean, scale, weights, float(np.quantile(z @ weights, 1 - good.mean())))


def _measured(documents: DataFrame, model: RankingModel | None) -> DataFrame:
    """Keep ``doc_id`` and ``label``; add measures or, with a model, the score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            found = [measures(hasher, data, offsets) for _, data, offsets in tb.chunks(batch.column(1))]
            if not found:
                continue
            x = np.concatenate(found)
            value = pa.array(list(x)) if model is None else pa.array(model.score(x))
            yield pa.record_batch([batch.column(0), value], names=["key", "value"])

    kind = documents.dtypes[0][1]
    return documents.mapInArrow(run, f"key {kind}, value {'double' if model else 'array<double>'}")


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> RankingModel:
    """Fit on ``documents (doc_id, text)`` and ``labels (doc_id, label 0 or 1)``.

    At most ``max_labelled`` labelled documents, picked by a hash of their
    ids, take part; their measures are what the driver gathers.  Null labels
    are left out.
    """
    sample = labels.where("label is not null").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    rows = _measured(
        documents.join(F.broadcast(sample), "doc_id").select(F.col("label").cast("int"), "text"), None
    ).toPandas()
    x = np.stack(rows["value"]) if len(rows) else np.zeros((0, 12))
    return fit(x, rows["key"].to_numpy() == 1)


def score_documents(documents: DataFrame, model: RankingModel) -> DataFrame:
    """Quality of every row of ``documents (doc_id, text)``, as ``(doc_id, score)``.

    A null text scores as an empty one.
    """
    return _measured(documents.select("doc_id", "text"), model).toDF("doc_id", "score")
