"""Byte-level BPE encoding and decoding of whole texts, with numpy merge rounds over many words at once.

A text is cut into words by the tokenizer's pattern.  Each task numbers the
distinct words it meets and encodes the new ones of a batch together: their
bytes lie in one flat array of symbols, and every round looks up all
neighbouring pairs by binary search in the sorted pair keys, merges each
word's lowest-rank pair, and sets aside the words without one.  Texts are
then put together from the numbered words.

A round reads the whole word, so a run of many thousand letters would take the
square of its length.  In words over ``LONG`` bytes only the neighbours of a merge are
looked up again, and a heap tells which pair is next.

``ids`` holds little-endian unsigned 32-bit integers in one binary value, the
format that training jobs map into memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from forgeline.llm.batches import bound_batches

#: How byte-level BPE cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets its numbered words when they are more than this, or hold more symbols than sixteen times this.
KEPT_WORDS = 150_000
#: Words that are merged in the same rounds; the arrays of a round grow with them.
TOGETHER = 20_000
#: Bytes of a word from which on it is merged by itself.
LONG = 512
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(256 + n) for n in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class BytePairVocabulary:
    """The tables of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.specials.values()]) + 1
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.of_byte = np.array([vocabulary[s] for s in symbols], np.int64)
        self.pieces = [b""] * self.size
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in self.specials.items():
            self.pieces[i] = token.encode()
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], merged[self.ranks]

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and merged symbol of each pair key, for words that are merged pair by pair."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))


def encode_long_word(vocabulary: BytePairVocabulary, word: bytes) -> np.ndarray:
    """The symbols of one word, in time that grows with its length alone (and the heap's logarithm)."""
    merges, size, end = vocabulary.merges, vocabulary.size, len(word)
    symbols = vocabulary.of_byte[np.frombuffer(word, np.uint8)].tolist()
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))

    def pair(at: int) -> tuple[int, int] | None:
        """Rank and result of the symbol at ``at`` with the next one; merged symbols are -1 and have none."""
        there = after[at]
        return merges.get(symbols[at] * size + symbols[there]) if there < end and symbols[at] >= 0 else None

    # By rank, then from the left.
    waiting = [(found[0], at) for at in range(end) if (found := pair(at))]
    heapify(waiting)
    while waiting:
        rank, at = heappop(waiting)
        found = pair(at)
        if found is None or found[0] != rank:
            continue
        gone = after[at]
        symbols[at], symbols[gone] = found[1], -1
        after[at] = after[gone]
        if after[at] < end:
            before[after[at]] = at
        for start in (before[at], at):
            if start >= 0 and (found := pair(start)):
                heappush(waiting, (found[0], start))
    return np.array([s for s in symbols if s >= 0], np.int64)


def encode_words(vocabulary: BytePairVocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words in one array, and where each word starts in it (one more entry for the end)."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for number, word in enumerate(words):
        if len(word) > LONG:
            long = encode_long_word(vocabulary, word)
            done.append((np.full(long.size, number), long))
    words = [word if len(word) <= LONG else b"" for word in words]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    while symbols.size:
        pairs = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.keys, pairs), vocabulary.keys.size - 1)
        known = (vocabulary.keys[at] == pairs) & (owner[:-1] == owner[1:])
        ranks = np.append(np.where(known, vocabulary.ranks[at], NO_RANK), NO_RANK)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, symbols.size)))
        finished = lowest == NO_RANK
        if finished.any():
            done.append((owner[finished], symbols[finished]))
        chosen = np.flatnonzero((ranks == lowest) & ~finished)
        # Of equal pairs that overlap, as in "aaa", every second one merges, from the left.
        run = np.append(True, np.diff(chosen) > 1)[: chosen.size]
        first = np.maximum.accumulate(np.where(run, np.arange(chosen.size), 0))
        chosen = chosen[(np.arange(chosen.size) - first) % 2 == 0]
        symbols[chosen] = vocabulary.merged[at[chosen]]
        kept = ~finished
        kept[chosen + 1] = False
        symbols, owner = symbols[kept], owner[kept]
    owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
    order = np.argsort(owners, kind="stable")
    flat = np.concatenate([s for _, s in done])[order] if done else owners
    return flat.astype("<u4"), np.append(0, np.cumsum(np.bincount(owners, minlength=len(words))))


class Encoder:
    """Encodes texts one by one from words that it has numbered; ``read`` numbers those of the next texts."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(WORDS)
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.flat = np.zeros(0, "<u4")
        self.starts = np.zeros(1, np.int64)
        for token, i in self.vocabulary.specials.items():
            self.numbers[token] = len(self.numbers)
            self.flat = np.append(self.flat, np.uint32(i)).astype("<u4")
            self.starts = np.append(self.starts, self.flat.size)

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens in it stand alone."""
        if self.special is None or not self.special.search(text):
            return self.pattern.findall(text)
        return [
            word
            for part in self.special.split(text)
            for word in ([part] if part in self.vocabulary.specials else self.pattern.findall(part))
        ]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.numbers) > KEPT_WORDS or self.flat.size > 16 * KEPT_WORDS:
            self.forget()
        numbers, coded, new = self.numbers, [], []
        for text in texts:
            words = self.split(text)
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
                new.append(word.encode())
            coded.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        for at in range(0, len(new), TOGETHER):
            flat, starts = encode_words(self.vocabulary, new[at : at + TOGETHER])
            self.starts = np.append(self.starts, self.starts[-1] + starts[1:])
            self.flat = np.append(self.flat, flat)
        return [self.join(words) for words in coded]

    def join(self, words: np.ndarray) -> bytes:
        starts, lengths = self.starts[words], self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if ends.size else 0) + np.repeat(starts - (ends - lengths), lengths)
        return self.flat[at].tobytes()


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` for every row: the whole text as token ids.  A null text is an empty one; other columns are left out."""
    tables = bound_batches(docs.sparkSession).sparkContext.broadcast(BytePairVocabulary(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tables.value)
        for batch in batches:
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("ids", BinaryType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """``id, ids, text`` from ``id, ids``, special tokens included.  Bytes that are no valid UTF-8 become U+FFFD."""
    tables = bound_batches(encoded.sparkSession).sparkContext.broadcast(BytePairVocabulary(tokenizer_path).pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = tables.value.__getitem__
        for batch in batches:
            texts = [
                b"".join(map(piece, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    schema = StructType([*rows.schema.fields, StructField("text", StringType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
