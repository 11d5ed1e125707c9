"""Packing tokenized documents into training sequences of fixed length.

Overlong documents are first cut into full windows.  The remainders are
packed by best-fit decreasing: longest first, each into the open sequence
with the least room that still holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsflow.llm import text_batches as tb

#: Distinct parts of words whose ids a task keeps; the store starts anew when full.
CACHED_PARTS = 800_000
#: Bytes of text encoded at a time: the more, the fewer parts are looked up again.
CHUNK = 4 << 20
#: No token joins an ASCII letter or digit with the ASCII symbol after it.
LETTERS = tb.byte_class((0x30, 0x39), (0x61, 0x7A))
SYMBOLS = tb.byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: First bytes of the combining marks that may merge with an ASCII letter.
MARKS = (b"\xcc", b"\xcd")


class WordEncoder:
    """Token ids of whole UTF-8 texts, as little-endian 32-bit numbers.

    The vocabulary must drop white space, ignore the case of ASCII letters and
    split letters from symbols.  Words then encode independently, and each
    distinct part of a word is encoded once.
    """

    def __init__(self, model: Tokenizer) -> None:
        self._model = model
        # In texts with these, words are neither lower-cased nor cut.
        added = [t.content for t in model.get_added_tokens_decoder().values()]
        self._whole = [*MARKS, *(content.encode().lower() for content in added)]
        # Runs of letters hold no added token, so they need not be searched for any.
        self._plain = Tokenizer(model.model)
        self._plain.pre_tokenizer = model.pre_tokenizer
        self._joins = model.pre_tokenizer is not None and not any(content.replace(" ", "").isalpha() for content in added)
        self._last = np.zeros(model.get_vocab_size(), bool)
        self._last[[i for token, i in model.get_vocab().items() if token.endswith("</w>")]] = True
        self._parts: dict[bytes, bytes] = {}
        one, *apart = self._encode([b"One  two!\n", b"one", b"two", b"!"])
        if one != b"".join(apart):
            raise ValueError("the vocabulary does not encode words independently")

    @classmethod
    def from_file(cls, path: str) -> WordEncoder:
        return cls(Tokenizer.from_file(path))

    def _encode(self, parts: list[bytes]) -> list[bytes]:
        texts = [part.decode() for part in parts]
        return [
            np.asarray(self._model.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts
        ]

    def _encode_letters(self, parts: list[bytes]) -> list[bytes]:
        """Encode runs of letters in one go, and cut the ids where a run's last token is."""
        if not self._joins:
            return self._encode(parts)
        text = b" ".join(parts).decode()
        if self._model.normalizer is not None:
            text = self._model.normalizer.normalize_str(text)
        ids = np.asarray(self._plain.encode_batch_fast([text])[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
        if len(ends) != len(parts):  # the vocabulary takes some letter for a symbol
            return self._encode(parts)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The parts that texts are encoded by, and each text's first."""
        low = tb.lower_ascii(data)
        text = low.tobytes()
        whole = [any(rare in text[a:b] for rare in self._whole) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        whole = np.repeat(whole, np.diff(offsets)).astype(bool)
        cuts = np.flatnonzero(LETTERS[low[:-1]] & SYMBOLS[low[1:]] & ~whole[1:]) + 1
        inside = tb.not_space()
        starts, ends, firsts = tb.words(data, np.concatenate([offsets, cuts]), inside)
        sizes = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = np.where(whole, data, low)[inside[data]]
        buffers = [None, pa.py_buffer(sizes), pa.py_buffer(letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), firsts[: len(offsets)]

    def _known(self, parts: list[bytes]) -> list[bytes]:
        """The ids of distinct parts."""
        if len(self._parts) > CACHED_PARTS:
            self._parts.clear()
        if new := [part for part in parts if part not in self._parts]:
            letters = [part for part in new if part.decode().isalpha()]
            others = list(set(new).difference(letters))
            self._parts.update(zip(letters, self._encode_letters(letters), strict=True))
            self._parts.update(zip(others, self._encode(others), strict=True))
        return [self._parts[part] for part in parts]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per chunk of texts: the first one's number, all ids, and where each text's begin and end."""
        for first, data, offsets in tb.chunks(texts, CHUNK):
            parts, firsts = self._split(data, offsets)
            parts = parts.dictionary_encode()
            _, cuts, letters = parts.dictionary.buffers()
            cuts, letters = np.frombuffer(cuts, np.int64)[: len(parts.dictionary) + 1].tolist(), letters.to_pybytes() if letters else b""
            known = self._known([letters[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            ids = np.frombuffer(b"".join(known), "<u4")
            sizes = np.asarray([len(part) // 4 for part in known], np.int64)
            used = np.asarray(parts.indices)
            n = sizes[used]
            ends = np.concatenate([[0], np.cumsum(n)])
            places = np.repeat((np.cumsum(sizes) - sizes)[used] - ends[:-1], n) + np.arange(ends[-1])
            yield first, ids[places], ends[firsts]

    def ids(self, text: bytes) -> bytes:
        """The ids of one text."""
        return b"".join(ids.tobytes() for _, ids, _ in self.encode(pa.array([text])))


def cut_documents(
    documents: DataFrame,
    load: Callable[[], WordEncoder],
    length: int = 4096,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into pieces.

    Returns ``(doc_id, start, length, ids_crc32, doc_tokens)``: full windows
    of ``length`` ids and, where ids are left over, one shorter piece.  A null
    or empty text is the end id alone.  ``load`` makes the encoder, once in
    each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load()
        end = np.asarray([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for first, found, cuts in encoder.encode(batch.column(1)):
                for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), first):
                    ids = found[a:b].tobytes() + end
                    n = len(ids) // 4
                    for start in range(0, n, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((row, start, len(piece) // 4, zlib.crc32(piece), n))
            columns = np.asarray(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                [batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


class OpenSequences:
    """Open sequences by remaining room, with a segment tree over the rooms."""

    def __init__(self, length: int) -> None:
        self._size = 1 << length.bit_length()
        self._tree = bytearray(2 * self._size)  # 1: some sequence below has that room
        self._open: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        node = room + self._size
        while node and not self._tree[node]:
            self._tree[node] = 1
            node >>= 1

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least ``need``."""
        tree, node = self._tree, need + self._size
        if not tree[node]:
            # Climb to the first subtree further right that has a sequence, then descend.
            while node & 1 or not tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self._size
        sequence = self._open[room].pop()
        if not self._open[room]:
            tree[node] = 0
            while (node := node >> 1) and not (tree[2 * node] or tree[2 * node + 1]):
                tree[node] = 0
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; no sequence exceeds ``length``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting, used = OpenSequences(length), 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        found = waiting.tightest(need) if need < length else None
        if found is None:
            found, used = (used, length), used + 1
        sequence[i], room = found
        offset[i] = length - room
        if room > need:
            waiting.put(int(sequence[i]), room - need)
    return sequence, offset


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset``.

    Spark merges the small piece rows into partitions of its advisory size,
    and each partition packs its own pieces.  A partition leaves a few
    sequences part-filled, whatever its size.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        rows = pd.concat(parts).sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit_decreasing(rows["length"].to_numpy(), length)
        first = TaskContext.get().partitionId() << 40
        yield rows.assign(sequence_id=sequence + first, offset=offset)

    schema = pieces.schema.simpleString()[len("struct<") : -1]
    return pieces.hint("rebalance", F.col("doc_id"), F.col("start")).mapInPandas(
        run, f"{schema},sequence_id:bigint,offset:bigint"
    )
