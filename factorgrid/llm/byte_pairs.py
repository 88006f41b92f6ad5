"""Byte-pair encoding and decoding with a pair occurrence index.

The encoder follows a published byte-level vocabulary file: special tokens are
cut out, the rest is split into pieces by the vocabulary's pattern, and each
piece's bytes are merged pair by pair in the order of the merge list.

A batch of texts is encoded together.  Its distinct pieces, that no earlier
batch had, lie in one array of symbols.  An index maps every adjacent pair
that the merge list knows to its positions; ranks are applied in ascending
order, each to all its positions at once, and the lists of the pairs that a
merge creates are extended.  A merge can only create pairs of higher rank, so
one ascending pass gives the same tokens as merging piece by piece.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.llm.text_batches import release_memory, text_slices

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pieces kept between batches.
REMEMBERED = 200_000
#: Bytes of text encoded together.
TOGETHER = 1 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary: encodes and decodes batches of texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocabulary = stored["model"]["vocab"]
        letters = byte_letters()
        back = {c: b for b, c in enumerate(letters)}
        self.of_byte = np.array([vocabulary[c] for c in letters], np.int64)
        self.content = {i: bytes(back[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.content |= {i: token.encode() for token, i in self.special.items()}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in stored["model"]["merges"]]
        self.width = max(self.content) + 1
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.by_pair = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.by_pair]
        self.pair_at = pairs
        self.pieces = regex.compile(PIECES)
        self.cut = regex.compile("(" + "|".join(regex.escape(s) for s in self.special) + ")") if self.special else None
        self.forget()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 for pairs that don't merge."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.by_pair[at], -1)

    def merge(self, pieces: list[str]) -> list[np.ndarray]:
        """The token ids of each piece."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        # One array of symbols; -1 between pieces stops pairs from crossing.
        joined = np.full(sum(map(len, raw)) + len(raw) + 1, -1, np.int64)
        ends = np.cumsum([len(r) + 1 for r in raw])
        body = np.ones(len(joined), bool)
        body[0] = False
        body[ends] = False
        joined[body] = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        after = np.arange(1, len(joined) + 1)
        before = np.arange(-1, len(joined) - 1)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def note(positions: np.ndarray) -> None:
            rank = self.ranks(joined[positions], joined[after[positions]])
            positions, rank = positions[rank >= 0], rank[rank >= 0]
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            positions, rank = positions[order], rank[order]
            starts = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
            for r, found in zip(rank[starts].tolist(), np.split(positions, starts[1:])):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(found)

        note(np.arange(len(joined) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = divmod(int(self.pair_at[rank]), self.width)
            at = at[(joined[at] == left) & (joined[after[at]] == right)]
            if left == right and len(at) > 1:
                at = self.leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            joined[at] = self.merged[rank]
            joined[gone] = -2
            after[at] = after[gone]
            before[after[at]] = at
            note(np.unique(np.concatenate([at, before[at]])))
        bounds = np.r_[0, ends]
        alive = np.flatnonzero(joined >= 0)
        return np.split(joined[alive], np.searchsorted(alive, bounds[1:-1]))

    @staticmethod
    def leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of positions in ascending order whose pairs overlap, every other one from the left."""
        linked = np.r_[False, after[at[:-1]] == at[1:]]
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(linked, 0, place))
        return at[(place - run) % 2 == 0]

    def forget(self) -> None:
        """Start anew with the special tokens as the only known pieces."""
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.known: list[tuple[int, str, bytes]] = []
        for token, i in self.special.items():
            self.number[token]
            self.known.append((1, str(i), token.encode()))

    def learn(self) -> None:
        """Encode the numbered pieces not yet known: their token count, ids as text, and decoded bytes."""
        new = list(islice(self.number, len(self.known), None))
        for ids in self.merge(new) if new else []:
            ids = ids.tolist()
            self.known.append((len(ids), ",".join(map(str, ids)), b"".join(map(self.content.__getitem__, ids))))

    def split(self, text: str) -> list[str]:
        """The pieces of a text; a special token is a piece of its own."""
        if self.cut is None or not self.cut.search(text):
            return self.pieces.findall(text)
        parts = self.cut.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces.findall(part))]

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: number of tokens, the ids joined by commas, and the text decoded from them."""
        if len(self.number) > REMEMBERED:
            self.forget()
        # A text is held as the numbers of its pieces, far smaller than the pieces themselves.
        numbered = [np.fromiter(map(self.number.__getitem__, self.split(t)), np.int32) for t in texts]
        self.learn()
        for numbers in numbered:
            found = [self.known[n] for n in numbers.tolist()]
            yield (sum(f[0] for f in found), ",".join([f[1] for f in found]),
                   b"".join([f[2] for f in found]).decode("utf-8", "replace"))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 ids: bool = False) -> DataFrame:
    """Token count and digests of ids and decoded text per document; with ``ids``, the ids too.

    ``vocabulary`` is a file the driver reads; Spark hands it to the
    executors.  Returns ``key``, n_tokens, ids_sha256 (of the decimal ids
    joined by commas), decoded_sha256 (of the decoded text in UTF-8).  Null
    and empty texts have no tokens.  Texts are cut into slices of bounded size,
    one text at least.  Rows that repeat are encoded each; an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_vocabulary(SparkFiles.get(name))
        for part in text_slices(batches, "text", TOGETHER):
            counts, digests, decoded, lists = [], [], [], []
            for n, joined, back in pairs.encode_batch(part["text"].to_pylist()):
                counts.append(n)
                digests.append(hashlib.sha256(joined.encode()).hexdigest())
                decoded.append(hashlib.sha256(back.encode()).hexdigest())
                if ids:
                    lists.append(np.fromiter(map(int, joined.split(",") if joined else []), np.int32))
            columns = [part["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(lists, pa.list_(pa.int32()))] if ids else []),
                                             names + (["ids"] if ids else []))
        # Spark reuses this process for other tasks.
        pairs.forget()
        release_memory()

    schema = f"id {dict(rows.dtypes)['id']}, n_tokens long, ids_sha256 string, decoded_sha256 string" \
        + (", ids array<int>" if ids else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", key)
