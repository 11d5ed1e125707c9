"""Token counts by byte-pair merging, without producing token ids.

A text's count is the number of symbols it starts from minus the number of
merges.  Merging pops the best-ranked adjacent pair from a heap and joins it
in a linked list of symbols, again and again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words whose counts a task keeps; the store starts anew when full.
CACHED_WORDS = 600_000
POSITION = (1 << 40) - 1


class PieceCounter:
    """Counts the pieces of a SentencePiece BPE model for whole texts.

    ``scores`` maps each mergeable piece to its score; a higher one merges
    first.  Characters outside the vocabulary count as one token per UTF-8
    byte.  No piece may hold a space mark after another character, so words
    with their leading space merge independently of each other.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        order = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {piece: order[score] * (POSITION + 1) for piece, score in scores.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores):
            raise ValueError("the vocabulary has pieces that span words")
        self._joined = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self._words: dict[str, int] = {}
        self._parts: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceCounter:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        # Texts are taken as they are; models that rewrite them first don't fit.
        if model.normalize("a  ﬁ① ") != f"{SPACE}a{SPACE}{SPACE}ﬁ①{SPACE}":
            raise ValueError("the model normalises its input")
        return cls(
            {
                model.id_to_piece(i): model.get_score(i)
                for i in range(model.get_piece_size())
                if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
            }
        )

    def merge(self, part: str) -> int:
        """Merge one run of characters and return how many tokens are left."""
        ranks, symbols = self._ranks, list(part)
        count = n = len(symbols)
        if not ranks.keys() >= set(symbols):
            count = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in symbols)
        # One number holds a pair's rank and, below it, where its left symbol is.
        heap = [
            ranks[pair] + left for left, pair in enumerate(map(add, part, part[1:])) if pair in ranks
        ]
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        symbols.append("")
        while heap:
            best = heappop(heap)
            left = best & POSITION
            right = after[left]
            pair = symbols[left] + symbols[right] if symbols[left] and right < n else ""
            # A pair is stale once either of its symbols has been merged.
            if ranks.get(pair) != best - left:
                continue
            symbols[left], symbols[right] = pair, ""
            count -= 1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (rank := ranks.get(pair + symbols[following])) is not None:
                    heappush(heap, rank + left)
            previous = before[left]
            if previous >= 0 and (rank := ranks.get(symbols[previous] + pair)) is not None:
                heappush(heap, rank + previous)
        return count

    def _word(self, word: str) -> int:
        """Count a word by its parts: no merge joins characters that no piece joins."""
        joined, parts = self._joined, self._parts
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in joined]
        total, start = 0, 0
        for end in (*cuts, len(word)):
            part = word[start:end]
            known = parts.get(part)
            if known is None:
                known = parts[part] = self.merge(part)
            total, start = total + known, end
        return total

    def count(self, text: str) -> int:
        if not text:
            return 0
        words, total = self._words, 0
        if len(words) > CACHED_WORDS:
            words.clear()
        if len(self._parts) > CACHED_WORDS:
            self._parts.clear()
        spaced = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in spaced or spaced.endswith(SPACE):
            units = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", spaced)
        else:
            units = [SPACE + w for w in spaced[1:].split(SPACE)]
        for unit in units:
            known = words.get(unit)
            if known is None:
                known = words[unit] = self._word(unit)
            total += known
        return total


def count_tokens(
    documents: DataFrame, load: Callable[[], PieceCounter], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, as ``(doc_id, n_bytes, n_tokens)``.

    ``load`` makes the counter, once in each task.  A null or empty text has
    no bytes and no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load()
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(1)]
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                    "n_tokens": pa.array([counter.count(t) for t in texts], pa.int64()),
                }
            )

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
