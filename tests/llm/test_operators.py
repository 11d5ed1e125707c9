"""Corpus operators against brute-force versions, on small invented texts."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest

from obsflow.llm import (
    components,
    decontamination,
    license_scan,
    license_texts,
    line_dedup,
    ngram_join,
    packing,
    pairwise_quality,
    quality_rules,
    repeated_passages,
    set_links,
    token_counts,
    toxic_passages,
)

SPACE = "[^\x20\x09-\x0d]+"


def invented_texts() -> list[str | None]:
    """Random words with copies, changed copies, shared lines and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 8))) for _ in range(300)]

    def text(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", ",", ".\n"]) for _ in range(n))

    base = [text(n) for n in (3, 40, 90, 200, 400, 60, 120)]
    changed = [t.replace(t.split()[len(t.split()) // 2], "other", 1) for t in base]
    shared = text(60)
    mixed = [f"{text(20)}\n{shared}\n{text(5)}" for _ in range(4)]
    return [*base, *changed, *mixed, base[3], base[3], None, "", " \n\t", "one", "ONE", "same line\n" * 50]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts(), 1))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, id long").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def groups(sets: dict, percent: int) -> dict:
    """The smallest linked key of each key, by comparing all pairs."""
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


def test_rule_measures(documents, texts):
    for row in quality_rules.apply_rules(documents).collect():
        text = texts[row.doc_id] or ""
        words, places = re.findall(SPACE, text), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_near_duplicates(documents, empty, texts, percent, size):
    sets = {}
    for i, text in texts.items():
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents, percent, size).collect()}
    expected = groups(sets, percent)
    assert found == {i: (len(sets[i]), expected[i]) for i in texts}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_repeated_lines(documents, empty, texts):
    places, sets = defaultdict(list), {}
    for i, text in texts.items():
        for n, line in enumerate((text or "").split("\n"), 1):
            if re.search(SPACE, line):
                places[line].append((i, n))
                sets[line] = {line[j : j + 5] for j in range(max(1, len(line) - 4))}
    linked = defaultdict(list)
    for line, root in groups(sets, 80).items():
        linked[root] += places[line]
    expected = {p for group in linked.values() for p in group if p != min(group)}
    repeated = line_dedup.repeated_lines(documents)
    assert {(r.doc_id, r.line_no) for r in repeated.collect()} == expected
    kept = {r.doc_id: r.text for r in line_dedup.remove_lines(documents, repeated).collect()}
    assert {i for i, t in texts.items() if not re.search(SPACE, t or "")} <= kept.keys()
    assert line_dedup.repeated_lines(empty).count() == 0


def test_short_lines_with_one_changed_character(spark):
    # Invented lines of 60 characters, in one and in three bytes each.
    latin = "".join(random.Random(1).sample([chr(c) for c in range(33, 127)], 60))
    texts = [latin, latin[:30] + " " + latin[31:]]
    texts += ["".join(chr(0x4E00 + ord(c)) for c in t) for t in texts]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_dedup.repeated_lines(documents).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(1, 0), (3, 2)}


def test_lines_meet_their_leaders_only_once(spark, monkeypatch):
    # Invented lines, about 0.7 similar to one another.
    draw = random.Random(4)
    base = "".join(draw.choices("abcdefghij ", k=400))
    lines = [base[: 130 * i] + "".join(draw.choices("uvwxyz", k=35)) + base[130 * i + 35 :] for i in range(3)]
    compared, similar = [], line_dedup._similar

    def noted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_similar", noted)
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert line_dedup.repeated_lines(documents).count() == 0
    assert compared == [3, 0]


def test_lines_of_a_family_meet_without_their_leader(spark):
    # Invented lines: pairs that are about 0.9 similar, and 0.6 to 0.7 to the other pairs.
    draw = random.Random(3)

    def change(line: str, start: int, n: int) -> str:
        return line[:start] + "".join(draw.choices("uvwxyz", k=n)) + line[start + n :]

    base = "".join(draw.choices("abcdefghij ", k=400))
    family = [change(base, draw.randrange(300), 50) for _ in range(40)]
    lines = [x for line in family for x in (line, change(line, 380, 8))]
    size = line_dedup.SHINGLE
    expected = groups({i: {x[j : j + size] for j in range(len(x) - size + 1)} for i, x in enumerate(lines)}, 80)
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    repeated = line_dedup.repeated_lines(documents)
    assert {r.doc_id: r.kept_doc_id for r in repeated.collect()} == {i: k for i, k in expected.items() if i != k}


def test_unlike_lines_of_a_family_are_not_compared(spark, monkeypatch):
    # Invented lines: 12 that are about 0.7 similar to one another, each with a copy that is over 0.9 similar to it.
    draw = random.Random(6)

    def change(line: str, start: int, n: int) -> str:
        return line[:start] + "".join(draw.choices("uvwxyz", k=n)) + line[start + n :]

    base = "".join(draw.choices("abcdefghij ", k=400))
    family = [change(base, 30 * i, 28) for i in range(12)]
    lines = [x for line in family for x in (line, change(line, 380, 8))]
    compared, across = [], line_dedup.across

    def noted(*args):
        pairs = across(*args)
        compared.extend(pairs.collect())
        return pairs

    monkeypatch.setattr(line_dedup, "across", noted)
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = line_dedup.repeated_lines(documents).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(i + 1, i) for i in range(0, 24, 2)}
    assert not compared  # the copies met as leaders of a key


@pytest.mark.parametrize("max_group", [2_000, 1])
def test_repeated_passages(documents, empty, texts, monkeypatch, max_group):
    monkeypatch.setattr(repeated_passages, "MAX_GROUP", max_group)
    starts = defaultdict(list)
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, text in data.items():
        for at in range(len(text) - 199):
            starts[text[at : at + 200]].append((i, at))
    gone = {i: bytearray(len(t)) for i, t in data.items()}
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at : at + 200] = b"\1" * 200
    cleaned = repeated_passages.remove_spans(documents, repeated_passages.repeated_spans(documents))
    for row in cleaned.collect():
        kept = bytes(b for b, x in zip(data[row.doc_id], gone[row.doc_id], strict=True) if not x)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()
        assert row.n_removed == sum(gone[row.doc_id])
    assert repeated_passages.repeated_spans(empty).count() == 0


@pytest.mark.parametrize("length", [1, 7, 20, 40])
def test_suffix_ranks_leave_room_for_every_equal_place(length):
    data = np.frombuffer(bytes(random.Random(length).choices(b"ab", k=60)) * 2, np.uint8)
    starts = [data[i : i + length].tobytes() for i in range(len(data) - length + 1)]
    ranks, classes, places = np.unique(
        repeated_passages.suffix_classes(data, length), return_inverse=True, return_counts=True
    )
    assert classes.tolist() == [sorted(set(starts)).index(start) for start in starts]
    assert (np.diff(ranks) >= places[:-1]).all()


def test_token_counts_match_the_tokenizer(documents, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    counted = token_counts.count_tokens(documents, lambda: token_counts.PieceCounter.from_file(path))
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(model.encode(t or "")) for i, t in texts.items()}
    counter = token_counts.PieceCounter.from_file(path)
    for text in ("a  b ", "<s> x", "▁x ▁▁", "\0😀①", "a" * 500):
        assert counter.count(text) == len(model.encode(text))


def test_packing_places_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, length = Tokenizer.from_file(path), 256
    pieces = packing.cut_documents(documents, lambda: packing.WordEncoder.from_file(path), length)
    rows = packing.pack(pieces, length).collect()
    for i, text in texts.items():
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [
            (s, len(ids[s : s + length]), zlib.crc32(np.asarray(ids[s : s + length], "<u4").tobytes()))
            for s in range(0, len(ids), length)
        ]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, n in sorted(placed):
            assert offset == end
            end += n
        assert end <= length


def test_words_encode_as_in_their_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, encoder, draw = Tokenizer.from_file(path), packing.WordEncoder.from_file(path), random.Random(3)
    odd = ["a", "J", "\u030c", "\u0301", "E", "İ", "Σ", "'s", "'", "!", ".", "9", "½", " ", "\n", "\xa0", "\x1c", "漢", "か"]
    odd += ["\u3099", "\u0338", "<", "K", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "\0", "—", "😀"]
    for _ in range(3000):
        text = "".join(draw.choices(odd, k=draw.randint(0, 9)))
        expected = np.asarray(model.encode(text, add_special_tokens=False).ids, "<u4")
        assert encoder.ids(text.encode()) == expected.tobytes(), ascii(text)


def test_a_column_of_texts_is_encoded_at_once():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, encoder = Tokenizer.from_file(path), packing.WordEncoder.from_file(path)
    texts = ["One two!", None, "", "two\u0301 ONE", " ÉTÉ don't", "!", "x9 <|endoftext|>ONE", "one"]
    (first, ids, cuts), *others = encoder.encode(pa.array(texts))
    assert (first, others) == (0, [])
    found = [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert found == [model.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_licenses(spark):
    notice = "released under the MIT LICENCE"
    rows = [(1, notice), (2, f"words\n{notice}!\nwords"), (3, "a license"), (4, None), (5, ""), (6, f"{notice} not")]
    found = license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), license_scan.known_digests(spark)
    )
    assert {tuple(r) for r in found.collect()} == {(1, None, "MIT"), (2, 2, "MIT")}


def test_notice_behind_a_copyright(spark):
    # Made-up owners.
    line = "Copyright 2024 Some Owner, Inc. Released under the MIT License. All rights reserved."
    rows = [(1, line), (2, f"words\n{line}\nwords"), (3, "Copyright 2024 License Owner. No notice.")]
    found = license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), license_scan.known_digests(spark)
    )
    assert sorted(map(tuple, found.collect())) == [(1, None, "MIT"), (2, 2, "MIT")]


@pytest.fixture(scope="module")
def whole_licenses(spark):
    """What is found in each published text, reflowed and under a made-up copyright."""
    folder = files("obsflow.llm").joinpath("licenses")
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir()}
    texts["Apache-2.0"] = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some Owner")
    holder = "Copyright (c) 2020, Some Owner\nAll rights reserved.\n\n"
    texts |= {"BSD-2-Clause": holder + license_texts._BSD_2, "BSD-3-Clause": holder + license_texts._BSD_3}
    rows = [(name, text.replace("\n", " \n  ")) for name, text in texts.items()]
    found = license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id string, text string"), license_scan.known_digests(spark)
    )
    return {r.doc_id: r.license_id for r in found.where("line_no is null").collect()}


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0"]
    + ["LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"],
)
def test_whole_license_text(whole_licenses, name):
    assert whole_licenses.get(name) == name


def test_benchmark_passages(spark, texts):
    words = re.findall(SPACE, texts[3])[:60]
    changed = words[:30] + ["changed"] + words[31:]
    items = [(1, " ".join(words)), (2, None), (3, ""), (4, " ".join(re.findall(SPACE, texts[4])[:50]))]
    rows = [
        (1, "before that " + re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words)) + " and after"),
        (2, " ".join(changed)),
        (3, " ".join(words[:20])),
        (4, None),
        (5, ""),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1)}


def test_models_rank_held_out_documents(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("aeioumnrst", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(400):
        text = draw.choices(words, k=80)
        if i % 4 == 0:  # an invented slur, and symbols for junk
            text = [w + "###" for w in text]
            text[20:22] = ["badword", "badword"]
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    toxic = spark.createDataFrame(labels, "doc_id long, label int")
    good = toxic.selectExpr("doc_id", "1 - label as label")
    for operator, marked in ((toxic_passages, toxic), (pairwise_quality, good)):
        model = operator.train(documents, marked.where("doc_id < 300"))
        scores = {r.doc_id: r.score for r in operator.score_documents(documents, model).collect()}
        assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
        held_out = [r for r in marked.collect() if r.doc_id >= 300]
        assert sum((scores[r.doc_id] >= operator.CUT) == (r.label == 1) for r in held_out) >= 95
        operator.score_documents(documents, operator.train(documents, marked.limit(0))).count()


def test_equally_frequent_components_give_one_main(spark):
    for rows in ([(1, 7, 5), (2, 7, 3), (3, 7, 4)], [(3, 7, 4), (1, 7, 5), (2, 7, 3)]):
        placed = spark.createDataFrame(rows, "id long, key long, component long")
        assert {r.main for r in set_links.unsettled(placed).collect()} == {3}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
    assert {r.node: r.component for r in found.collect()} == expected


def test_further_prefixes_never_dismiss_similar_sets():
    from obsflow.llm.ngram_join import further_prefixes, may_be_similar

    random = np.random.default_rng(5)
    dismissed = 0
    for percent in (50, 80, 90, 100):
        for n in (1, 2, 7, 60, 900):
            for _ in range(40):
                x, extra = (np.unique(random.integers(0, 1 << 63, n).astype(np.uint64)) for _ in range(2))
                y = np.unique(np.concatenate([x[random.random(n) < random.random()], extra[random.random(n) < 0.1]]))
                similar = 100 * len(np.intersect1d(x, y)) >= percent * len(np.union1d(x, y))
                passes = may_be_similar(
                    further_prefixes(x, percent), further_prefixes(y, percent), len(x) + len(y), percent
                )
                assert passes or not similar
                dismissed += not passes
    assert dismissed > 100


def test_groups_are_settled_once_all_nodes_hang_under_roots(spark):
    def settled(*links):
        return components._settled(spark.createDataFrame(links, "high long, low long"))

    assert settled((2, 1), (3, 1), (5, 4))
    assert not settled((2, 1), (3, 2))
    assert not settled((3, 1), (3, 2))
