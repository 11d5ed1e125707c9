"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from obsflow.llm import queries, ranked_search


def terms_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_by_scoring_all(documents: dict, items: dict, k: int) -> set:
    counts = {i: Counter(terms_of(text)) for i, text in documents.items() if terms_of(text)}
    n_documents, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    spread = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items.items():
        scored = []
        for i, uses in counts.items():
            norm = 25 + 75 * sum(uses.values()) * n_documents // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * spread[t] + 1))) * (10**9 * uses[t] // (1000 * uses[t] + 8 * norm))
                for t in terms_of(text)
                if uses[t]
            )
            scored.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1) if s < 0}
    return found


@pytest.fixture(scope="module")
def texts():
    # Invented texts: rare and common words, copies, long and odd ones.
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé7", k=draw.randint(1, 5))) for _ in range(400)]

    def text(n: int) -> str:
        return ", ".join(words[min(int(draw.paretovariate(0.5)), 400) - 1].upper() for _ in range(n))

    documents = [text(draw.choice([1, 5, 30, 80])) for _ in range(400)]
    documents += documents[:20] * 3 + [None, "", "--- \n", text(5000), "common " * 3000]
    items = [text(draw.choice([1, 4, 40])) for _ in range(60)] + [documents[3], None, "?", "unknownword", "common common"]
    return dict(enumerate(documents, 1)), dict(enumerate(items, 100))


@pytest.mark.parametrize(("k", "block", "terms"), [(10, 300, 200), (3, 1 << 21, 1 << 20)])
def test_search(spark, texts, k, block, terms):
    documents, items = texts
    rows = [(i, t, 1.5) for i, t in documents.items()]
    table = spark.createDataFrame([*rows, (None, "lost", 0.0)], "doc_id long, text string, score double").repartition(3)
    asked = [(i, t, "x") for i, t in items.items()]
    asked = spark.createDataFrame([*asked, asked[0], (None, "common", "x")], "item_id long, text string, rank string")
    index = ranked_search.build_index(table, block)
    found = ranked_search.search(index, asked, k, terms).collect()
    assert {tuple(r) for r in found} == best_by_scoring_all(documents, items, k)
    assert len(found) == len({(r.item_id, r.rank) for r in found})
    assert ranked_search.search(index, asked.limit(0), k).count() == 0


def test_search_of_a_folder(spark, tmp_path):
    # Invented documents with text ids, and none at all.
    for name, rows in (("some", [("b", "red fox"), ("a", "red fox"), ("c", "blue")]), ("none", [])):
        spark.createDataFrame(rows, "doc_id string, text string").write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([("q", "Fox")], "item_id string, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    found = queries.benchmark_search(spark, str(tmp_path / "some")).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found) == [("q", 1, "a"), ("q", 2, "b")]
    assert queries.benchmark_search(spark, str(tmp_path / "none")).count() == 0
