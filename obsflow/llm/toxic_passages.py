"""Toxic passages: runs of words that are far likelier in toxic documents.

Words get log-odds between toxic and clean labelled documents, smoothed by a
Dirichlet prior in proportion to how common each word is.  A linear scan
finds every maximal-scoring segment of a text.  Extreme-value statistics say
how surprising a segment's score is in a clean text of that length, and a
document sums the surprise of its segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from obsflow.llm import text_batches as tb

#: A score from here on means toxic.
CUT = 0.3
#: What each word outside the lexicon takes off a segment's score.
DRIFT = 0.05


def _tokens(hasher: tb.RangeHash, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = tb.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
    starts, ends, firsts = tb.words(data, offsets, letters)
    return hasher.ranges(hasher.sums(data), starts, ends), firsts


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word fingerprints, their log-odds, and the calibration of scores."""

    words: np.ndarray
    weights: np.ndarray
    decay: float = 1.0  # a segment's chance falls by exp(-decay) per unit of score
    density: float = 1.0  # places per word where a segment may start by chance
    cut: float = 1.0  # the least surprise of a toxic document
    steepness: float = 1.0

    def segments(self, tokens: np.ndarray) -> list[tuple[int, int, float]]:
        """Every maximal-scoring segment as ``(first word, end, score)``.

        Only lexicon words add to a score, so the scan visits those alone and
        takes off the drift of the words between them at once.
        """
        if not len(self.words):
            return []
        at = np.searchsorted(self.words, tokens).clip(0, len(self.words) - 1)
        hits = np.flatnonzero(self.words[at] == tokens)
        # Start, end, total before and after, and the nearest earlier segment of a lesser total before.
        out: list[tuple[int, int, float, float, int]] = []
        total, last = 0.0, 0
        for hit, gain in zip(hits.tolist(), self.weights[at[hits]].tolist(), strict=True):
            before = total - DRIFT * (hit - last)
            total, last = before + gain, hit + 1
            start, low = hit, before
            # Join earlier segments while that raises the score of the whole.
            while True:
                lesser = len(out) - 1
                while lesser >= 0 and out[lesser][2] >= low:
                    lesser = out[lesser][4]
                if lesser < 0 or out[lesser][3] >= total:
                    break
                start, low = out[lesser][0], out[lesser][2]
                del out[lesser:]
            out.append((start, hit + 1, low, total, lesser))
        return [(start, end, high - low) for start, end, low, high, _ in out]

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of the chance that a clean text has such a segment."""
        expected = self.density * max(n_words, 1) * np.exp(-self.decay * score)
        return float(-np.log(max(-np.expm1(-expected), 1e-300)))

    def evidence(self, tokens: np.ndarray) -> float:
        """Summed surprise of a document's segments beyond what chance explains."""
        found = (self.surprise(score, len(tokens)) for _, _, score in self.segments(tokens))
        return sum(x for x in found if x > 1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """From 0 to 1; :data:`CUT` is where toxic documents begin."""
        distance = (np.log1p(evidence) - np.log1p(self.cut)) * self.steepness
        return 1 / (1 + np.exp(-distance.clip(-30, 30)) * (1 / CUT - 1))


def _word_counts(documents: DataFrame) -> DataFrame:
    """For each word, the toxic and the clean documents that use it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            toxic = np.asarray(batch.column(0)) == 1
            for first, data, offsets in tb.chunks(pc.utf8_lower(batch.column(1))):
                tokens, firsts = _tokens(hasher, data, offsets)
                rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                _, once = np.unique(tokens + tb.mix(rows.astype(np.uint64)), return_index=True)
                words, at = np.unique(tokens[once], return_inverse=True)
                ones = np.bincount(at, toxic[first + rows[once]], len(words)).astype(np.int64)
                yield pa.record_batch(
                    [words.view(np.int64), ones, np.bincount(at, minlength=len(words)) - ones],
                    names=["word", "toxic", "clean"],
                )

    counts = documents.select("label", "text").mapInArrow(run, "word long, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def lexicon(documents: DataFrame, least_weight: float = 2.0, least_z: float = 3.0) -> list[Row]:
    """Words that mark toxic documents, as rows of ``word`` (fingerprint) and ``weight``.

    The prior weighs a tenth of the labelled documents, so rare words need
    many more toxic than clean uses.  All words whose log-odds exceed
    ``least_weight`` and ``least_z`` standard errors are taken; the bounded
    number of labelled documents bounds theirs.
    """
    counts = _word_counts(documents)
    totals = counts.agg(
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("all_toxic"),
        F.coalesce(F.sum("clean"), F.lit(0)).alias("all_clean"),
    )
    prior = (F.col("toxic") + F.col("clean")) / 10
    every = (F.col("all_toxic") + F.col("all_clean")) / 10

    def log_odds(used: str, of: str):
        smoothed = F.col(used) + prior
        return F.log(F.try_divide(smoothed, F.col(of) + every - smoothed))  # null if there is no other word

    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    return (
        counts.where("toxic > 0")
        .join(F.broadcast(totals), how="cross")  # one row of totals
        .withColumn("weight", log_odds("toxic", "all_toxic") - log_odds("clean", "all_clean"))
        .withColumn("z", F.col("weight") / error)
        .where((F.col("z") > least_z) & (F.col("weight") > least_weight))
        .select("word", "weight")
        .collect()
    )


def _decay(weights: np.ndarray, share: np.ndarray) -> float:
    """Solve for the rate at which chance segments become rarer with their score."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share * np.exp(rate * weights)).sum() + (1 - share.sum()) * np.exp(-rate * DRIFT)
        low, high = (low, rate) if mean > 1 else (rate, high)
    return low


def _per_document(documents: DataFrame, model: ToxicityModel, scored: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            values: list[float] = []
            for _, data, offsets in tb.chunks(pc.utf8_lower(batch.column(1))):
                tokens, firsts = _tokens(hasher, data, offsets)
                values += [
                    model.evidence(tokens[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)
                ]
            out = np.asarray(values, float)
            yield pa.record_batch(
                [batch.column(0), pa.array(model.score(out) if scored else out)], names=["key", "value"]
            )

    return documents.mapInArrow(run, f"key {documents.dtypes[0][1]}, value double")


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Fit on ``documents (doc_id, text)`` and ``labels (doc_id, label 0 or 1)``.

    At most ``max_labelled`` labelled documents, picked by a hash of their
    ids, take part.  Null labels are left out.  Without both kinds of label
    the lexicon is empty and every document scores alike.
    """
    sample = labels.where("label is not null").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    labelled = documents.join(F.broadcast(sample), "doc_id").select(F.col("label").cast("int"), "text")
    rows = lexicon(labelled)
    words = np.asarray([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(words)
    weights = np.asarray([r.weight for r in rows], float)[order]
    # A clean text may use lexicon words too; assume one in a thousand words in all.
    share = np.full(len(rows), 1e-3 / max(len(rows), 1))
    model = ToxicityModel(words[order], weights, _decay(weights, share) if len(rows) else 1.0, 1e-3)
    seen = _per_document(labelled, model, scored=False).toPandas()
    toxic, evidence = seen["key"].to_numpy() == 1, seen["value"].to_numpy()
    if not toxic.any() or toxic.all():
        return model
    # The cut that mislabels the fewest of the labelled documents.
    tries = np.unique(np.append(evidence, 1.0))
    cuts = np.unique(np.quantile((tries[1:] + tries[:-1]) / 2, np.linspace(0, 1, 400))) if len(tries) > 1 else tries
    wrong = [(toxic != (evidence >= cut)).sum() for cut in cuts]
    return ToxicityModel(model.words, weights, model.decay, model.density, float(cuts[int(np.argmin(wrong))]), 3.0)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row of ``documents (doc_id, text)``, as ``(doc_id, score)``.

    A null text scores as an empty one.
    """
    return _per_document(documents.select("doc_id", "text"), model, scored=True).toDF("doc_id", "score")
