"""Byte-pair encoding and decoding of whole texts with a given byte-level vocabulary.

A text is cut into words, and a word into bytes.  The word's part boundaries and
the merge rank of each adjacent pair lie in one contiguous array each.  The
array is scanned for the lowest rank, that boundary is deleted, and only the
ranks on either side of it are looked up again.  New words of equal length take
these steps together, as the rows of one array.  Long words use a heap instead,
which finds the same merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"

#: The byte-level split into contractions, letters, numbers, other signs and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same split for texts without characters above U+00FF, which Python's own engine cuts faster.
LATIN_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"| ?[^\t-\r \x85\xa0A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")

#: Longer words are merged with a heap.
SHORT = 128
#: Words whose tokens a worker remembers.  Idle workers keep them, about 13 MB each.
REMEMBERED = 100_000
#: Characters whose new words are merged together.
BLOCK_CHARACTERS = 1 << 18

_NONE = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary(dict):
    """Token ids of a word, worked out when first asked for, and the bytes of each token."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items() if t not in self.added}
        self.bytes |= {i: t.encode() for t, i in self.added.items()}
        self.first = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = len(self.merged)
            self.merged.append(ids[left + right])
        # The same as arrays; the last pair stands for none.
        ordered = sorted((left << 32 | right, rank) for (left, right), rank in self.ranks.items())
        self.pairs, self.pair_ranks = np.array([*ordered, (-1, _NONE)], np.int64).T.copy()
        self.first_ids, self.merged_ids = np.array(self.first, np.int32), np.array(self.merged, np.int32)
        self.byte_ranks = self.rank(self.first_ids[:, None], self.first_ids[None, :])

    def __missing__(self, word: str | int) -> bytes:
        """Tokens of what is not remembered: a long word, or the id of an added token."""
        ids = [word] if isinstance(word, int) else self.merge_long(list(map(self.first.__getitem__, word.encode())))
        return array("i", ids).tobytes()

    def learn(self, words: set[str | int]) -> None:
        """Remember the tokens of all ``words`` but long ones."""
        if len(self) >= REMEMBERED:
            self.clear()
        by_size: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words - self.keys():
            raw = b"" if isinstance(word, int) else word.encode()
            if 0 < len(raw) <= SHORT:
                same = by_size.setdefault(len(raw), ([], []))
                same[0].append(word)
                same[1].append(raw)
        for size, (same, raws) in by_size.items():
            for rows, parts in self.merge(np.frombuffer(b"".join(raws), np.uint8).reshape(-1, size)):
                tokens, width = parts.tobytes(), 4 * parts.shape[1]
                for k, row in enumerate(rows.tolist()):
                    self[same[row]] = tokens[k * width:(k + 1) * width]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens, ``_NONE`` if they do not merge."""
        pairs = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NONE)

    def merge(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length, given as rows of bytes: rows that end with equally many tokens, and these."""
        rows, parts, ranks = np.arange(len(words)), self.first_ids[words], self.byte_ranks[words[:, :-1], words[:, 1:]]
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            merges = lowest < _NONE
            if not merges.all():
                yield rows[~merges], parts[~merges]
                rows, parts, ranks, at, lowest = (x[merges] for x in (rows, parts, ranks, at, lowest))
            own, left = np.arange(len(rows)), np.ones(parts.shape, bool)
            parts[own, at] = self.merged_ids[lowest]
            left[own, at + 1] = False
            parts = parts[left].reshape(len(rows), parts.shape[1] - 1)
            left = np.ones(ranks.shape, bool)
            left[own, at] = False
            ranks = ranks[left].reshape(len(rows), ranks.shape[1] - 1)
            for side in (at - 1, at):
                k = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[k, side[k]] = self.rank(parts[k, side[k]], parts[k, side[k] + 1])
        yield rows, parts

    def merge_long(self, parts: list[int]) -> list[int]:
        following, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, k) for k, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            right = following[k]
            if parts[k] < 0 or right < 0 or self.ranks.get((parts[k], parts[right])) != rank:
                continue
            parts[k], parts[right] = self.merged[rank], -1
            following[k] = following[right]
            if following[k] >= 0:
                before[following[k]] = k
            for a, b in ((before[k], k), (k, following[k])):
                if a >= 0 and b >= 0 and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def cut(self, text: str) -> list[str | int]:
        """The words of the text; the added tokens' own spellings stand for the ids of those tokens."""
        try:
            text.encode("latin-1")
            split = LATIN_WORDS.findall
        except UnicodeEncodeError:
            split = WORDS.findall
        out, at = [], 0
        for found in self.added_pattern.finditer(text):
            out += split(text[at:found.start()])
            out.append(self.added[found[0]])
            at = found.end()
        return out + split(text[at:]) if at else split(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        cut = list(map(self.cut, texts))
        self.learn(set().union(*cut))
        return [b"".join(map(self.__getitem__, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """One vocabulary, with the words it remembers, per worker process."""
    return Vocabulary(definition)


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text.  The folder defaults to TOKENIZER_DIR.

    It is read once, where the job starts, and sent along with the functions, so
    the machines that encode need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Token ids of the whole text, without added start or end tokens; null is empty."""
    def run(texts: pa.Array) -> pa.Array:
        words, rows, held, size = vocabulary(definition), [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > BLOCK_CHARACTERS:
                rows += words.encode(held)
                held, size = [], 0
        rows += words.encode(held)
        offsets = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    # Not to be run once for each column that reads the ids.
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(ids: Column, definition: str) -> Column:
    """The text behind the token ids, special tokens spelled out; null is null."""
    def run(rows: pa.Array) -> pa.Array:
        words = vocabulary(definition)
        return pa.array([None if row.as_py() is None else words.decode(row.values.to_numpy(zero_copy_only=False).tolist())
                         for row in rows], pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    definition = read_definition()
    coded = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", encode(F.col("text"), definition).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), definition), 256).alias("decoded_sha256"))


def tokenise_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``token_ids``; an existing column of that name is replaced."""
    return documents.withColumn("token_ids", encode(F.col("text"), read_definition()))
