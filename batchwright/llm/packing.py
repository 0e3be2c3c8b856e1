"""Pack tokenized documents into training windows of a fixed length.

Documents are tokenized where they are read and packed by the sum-of-squares
rule: a document goes to the open window whose move to its new fill level
raises the sum of squared window counts per level least. This keeps the open
windows spread over the fill levels, so that a well-fitting one is nearly always
at hand. Packing runs inside each task over the rows of its partition: nothing is
shuffled, no task depends on another, and memory is bounded by the number of open
windows. A repeated task repeats its whole packing, so a lost executor leaves no
half-packed windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PUNCTUATION = r"!-&(-/:-@\[-`{-~"
PIECE = re.compile(f"[{LETTERS}]+|[0-9]|[{PUNCTUATION}]+")
SIMPLE = re.compile(f"[{LETTERS}0-9{PUNCTUATION}]+")

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of space-separated words, kept between documents.

    The vocabulary's tokens never cross white space, so a text's ids are those of its
    words in turn. Words of Latin letters, digits and plain punctuation go straight to
    the merge table piece by piece; all others take the tokenizer's whole path. The
    table is emptied when it reaches ``most`` words, which bounds a worker's memory. The
    vocabulary's special tokens are found first, as the tokenizer does.
    """

    def __init__(self, path: str, most: int = 400_000):
        super().__init__({"": b""})
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merges = self.tokenizer.model
        special = {t.content: np.array([i], "<u4").tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special, self.between = special, re.compile(f"({'|'.join(map(re.escape, special))})")
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.visible = {ord(c): level.pre_tokenize_str(c)[0][0] for c in map(chr, range(33, 256)) if SIMPLE.fullmatch(c)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
            self[""] = b""
        if SIMPLE.fullmatch(word):
            ids = [t.id for piece in PIECE.findall(word.lower())
                   for t in self.merges.tokenize(piece.translate(self.visible))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return b"".join(self.special[part] if part in self.special else self._words(part) for part in self.between.split(text))
        return self._words(text)

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """The table of a worker process, which one task hands on to the next."""
    return WordIds(path)


class Windows:
    """Open windows by fill level; ``add`` and ``close`` yield finished rows.

    ``most_open`` bounds memory: when so many windows are open, the fullest one is
    topped up from the emptiest and closed. Pieces are (doc, start, ids, doc_tokens).
    """

    def __init__(self, size: int, first_id: int, most_open: int = 2048):
        self.size, self.next_id, self.most_open = size, first_id, most_open
        self.counts = np.zeros(size + 1, np.int64)
        self.levels: dict[int, list[list]] = {}

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield from self._emit([(doc, start, ids[4 * start:4 * (start + self.size)], total)])
        if whole < total:
            length = total - whole
            level = self._level_for(length)
            window = self._take(level) if level else []
            window.append((doc, whole, ids[4 * whole:], total))
            if level + length == self.size:
                yield from self._emit(window)
            else:
                self._put(level + length, window)
                if self.counts.sum() >= self.most_open:
                    yield from self._top_up()

    def close(self) -> Iterator[tuple]:
        """Pour the open windows together; what is left over goes into runs of power-of-two lengths."""
        while int(self.counts.sum()) > 1:
            yield from self._top_up()
        for level in list(self.levels):
            pieces = self._take(level)
            for bit in reversed(range(level.bit_length())):
                if level >> bit & 1:
                    run, pieces = _cut(pieces, 1 << bit)
                    yield from self._emit(run)

    def _level_for(self, length: int) -> int:
        """The fill level (0: a new window) whose window should take a piece of ``length`` ids."""
        highest = self.size - length
        here, there = self.counts[1:highest + 1], self.counts[1 + length:self.size + 1]
        if not highest or not here.any():
            return 0
        change = np.where(here > 0, 2 * (there - here) + 2, np.iinfo(np.int64).max)
        if here[-1]:
            change[-1] = 1 - 2 * here[-1]  # a full window leaves the count
        best = highest - int(np.argmin(change[::-1]))  # of equal levels the fullest
        return best if change[best - 1] <= 2 * self.counts[length] + 1 else 0

    def _put(self, level: int, window: list) -> None:
        self.levels.setdefault(level, []).append(window)
        self.counts[level] += 1

    def _take(self, level: int) -> list:
        window = self.levels[level].pop()
        self.counts[level] -= 1
        if not self.levels[level]:
            del self.levels[level]
        return window

    def _top_up(self) -> Iterator[tuple]:
        """Fill the fullest open window from the emptiest, cutting documents."""
        level = max(self.levels)
        window = self._take(level)
        while level < self.size and self.levels:
            source = min(self.levels)
            moved, rest = _cut(self._take(source), min(source, self.size - level))
            window += moved
            level += sum(len(p[2]) for p in moved) // 4
            if rest:
                self._put(sum(len(p[2]) for p in rest) // 4, rest)
        if level == self.size:
            yield from self._emit(window)
        else:
            self._put(level, window)

    def _emit(self, window: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in window:
            yield doc, start, len(ids) // 4, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1


def _cut(pieces: list, length: int) -> tuple[list, list]:
    """The first ``length`` ids of ``pieces``, and the rest."""
    taken, rest = [], []
    for doc, start, ids, total in pieces:
        n = min(length, len(ids) // 4)
        length -= n
        if n:
            taken.append((doc, start, ids[:4 * n], total))
        if 4 * n < len(ids):
            rest.append((doc, start + n, ids[4 * n:], total))
    return taken, rest


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut and pack every document of ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` ids.

    A document's ids are those of its text by the tokenizer file, then ``end_id``.
    Returns one row per piece: ``ids`` (binary, little-endian unsigned 32-bit), ``start``
    in the document, ``length``, the document's ``doc_tokens``, and the piece's
    ``offset`` in sequence ``sequence_id``. All sequences are full, but for at most one per
    bit of ``window`` and task, whose lengths are powers of two: no padding is needed.

    Null and empty texts have the end id alone. A repeated row is packed as often as it
    occurs, a null ``doc_id`` stays null, an empty table gives no rows, and columns
    other than the two are ignored. ``tokenizer_file`` must be readable on every worker.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        windows = Windows(window, TaskContext.get().partitionId() << 40)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from windows.add(doc, words.encode(text.as_py() or "") + end)
            yield from windows.close()

        held, size = [], 0
        for row in rows():
            held.append(row)
            size += len(row[3])
            if size >= 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack, PIECES)
