"""Periodic runs against a search of every period at every place."""

import hashlib
import random
import re

import numpy as np
import pytest

from obsflow.llm import periodic_runs, queries


def runs_by_search(words: list, least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_lyndon_words_of_random_sequences():
    draw = random.Random(1)
    for _ in range(300):
        symbols = draw.choices(range(1, draw.randint(2, 5)), k=draw.randint(1, 30))
        ranks = [0, *(sorted(set(symbols)).index(s) + 1 for s in symbols), 0]
        expected = [
            next(j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]) - i if ranks[i] else 0 for i in range(len(ranks))
        ]
        assert periodic_runs.lyndon_lengths(np.array(ranks)).tolist() == expected


@pytest.mark.parametrize("least", [2, 12])
def test_runs_of_random_sequences(least):
    draw = random.Random(2)
    for _ in range(300):
        part = draw.choices((1, 2), k=draw.randint(1, 7))
        symbols = draw.choices((1, 2), k=draw.randint(0, 20)) + part * draw.randint(1, 6) + part[:3] + [1, 2]
        found = periodic_runs.runs_of(np.array([0, *symbols, 0]), least)
        assert [(a - 1, b, c) for a, b, c in found.tolist()] == runs_by_search(symbols, least)


@pytest.fixture(scope="module")
def texts():
    # Invented texts: plain, repetitive, nested, odd and very long ones.
    draw = random.Random(3)
    words = ["".join(draw.choices("abcé", k=draw.randint(1, 4))) for _ in range(40)]

    def text(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    nested = " ".join(["a b a b c"] * 4 + ["d"]) + " "
    texts = [text(50), f"{text(9)}\n" * 5, nested * 3, "x " * 11, "x " * 12, f"\t{text(20)} {'y z ' * 9}\r\n{text(3)} {'y z ' * 6}"]
    texts += [None, "", " \n ", "one", "ok " * 200_000, texts[1]]
    return dict(enumerate(texts, 1))


def test_collapsed_texts(spark, texts):
    rows = [(None if i == 12 else i, t, "x", 5) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(documents).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 200_000, 1)] if i == 11 else runs_by_search(words, 12)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        row = found[None if i == 12 else i]
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0


def test_report_of_the_longest_run(spark):
    # Invented text: two runs of equal length, of which the first counts.
    text = "a b c " * 4 + "x " + "d e " * 6
    rows = queries.repetition_report(spark.createDataFrame([(7, text), (8, "plain")], "doc_id long, text string")).collect()
    digest = [hashlib.sha256(s.encode()).hexdigest() for s in ("0,12,3\n13,12,2\n", "a b c x d e", "", "plain")]
    assert [tuple(r) for r in sorted(rows)] == [
        (7, 2, 0, 12, 3, 4000, *digest[:2]),
        (8, 0, None, None, None, None, *digest[2:]),
    ]
