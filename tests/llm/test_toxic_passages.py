"""Toxic segments against an exhaustive search, and corpora with hardly a word."""

import random
import time

import numpy as np
import pytest

from obsflow.llm import toxic_passages


def segments_by_search(gains: list[float], first: int = 0) -> list[tuple[int, int, float]]:
    """Take out the best stretch of all, the shortest of equals, then go on left and right of it."""
    sums = np.concatenate([[0.0], np.cumsum(gains)])
    spans = [(sums[b] - sums[a], a - b, -a, b) for a in range(len(gains)) for b in range(a + 1, len(gains) + 1)]
    if not spans or max(spans)[0] <= 1e-9:
        return []
    best, _, start, end = max(spans)
    left, right = segments_by_search(gains[:-start], first), segments_by_search(gains[end:], first + end)
    return [*left, (first - start, first + end, best), *right]


def test_segments_are_those_of_an_exhaustive_search():
    draw = random.Random(6)
    words = np.arange(1, 6, dtype=np.uint64)
    for _ in range(300):
        weights = np.array([draw.uniform(0.1, 3) for _ in words])
        tokens = np.array(draw.choices(range(12), k=draw.randint(0, 25)), np.uint64)
        model = toxic_passages.ToxicityModel(words, weights)
        gains = [float(weights[int(t) - 1]) if 1 <= t <= 5 else -toxic_passages.DRIFT for t in tokens]
        found, expected = model.segments(tokens), segments_by_search(gains)
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in expected])


def test_the_scan_takes_linear_time():
    def seconds(hits: int) -> float:
        # Each gain is smaller than the drift before it, so no segments join.
        tokens = np.tile(np.array([1, *[9] * 20], np.uint64), hits)
        model = toxic_passages.ToxicityModel(np.array([1], np.uint64), np.array([0.5]))
        start = time.perf_counter()
        assert len(model.segments(tokens)) == hits
        return time.perf_counter() - start

    assert min(seconds(40_000) for _ in range(3)) < 20 * min(seconds(4_000) for _ in range(3))


def test_labelled_documents_with_one_word(spark):
    rows = [(i, "same Same", i % 2) for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxic_passages.train(documents.select("doc_id", "text"), documents.select("doc_id", "label"))
    assert not len(model.words)
    assert len({r.score for r in toxic_passages.score_documents(documents, model).collect()}) == 1
