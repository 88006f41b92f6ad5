"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are learned from all vectors in a few rounds.  Every round is a
Spark job: tasks find the nearest entries of their vectors and add the vectors up
per entry, and only those sums, whose number depends on the codebooks alone,
reach the driver.

Nearest entries are found in a tree of split points.  A node keeps, for every
split point and every subtree, the least and greatest distance between them.  By
the triangle inequality, a subtree whose distances all lie further from the
query's distance than the best entry so far holds nothing better and is skipped.
Distances used for skipping are rounded towards keeping; entries are compared by
whole-number squared distances, so ties always go to the lower index.
"""

from __future__ import annotations

import dataclasses
import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from factorgrid.session import materialize

#: Above the relative error of a square root of a 64-bit whole number.
ROUNDING = 1e-12
BRANCHES = 4


@dataclasses.dataclass
class SplitNode:
    """Split points (indexes of entries), the subtree of each, and distance ranges [split point, subtree]."""

    splits: np.ndarray
    children: list[SplitNode | None]
    low: np.ndarray
    high: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two arrays of whole numbers."""
    apart = a[:, None, :] - b[None, :, :]
    return (apart * apart).sum(axis=2)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> SplitNode | None:
    """A tree over the entries with indexes ``members``; split points are chosen far from each other."""
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    apart = squared_distances(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < min(BRANCHES, len(members)):
        nearest = apart[chosen].min(axis=0)
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
    owner = apart[chosen].argmin(axis=0)
    owner[chosen] = np.arange(len(chosen))
    distances = np.sqrt(apart[chosen])
    inside = [distances[:, owner == j] for j in range(len(chosen))]
    rest = np.setdiff1d(np.arange(len(members)), chosen)
    return SplitNode(
        members[chosen], [build_tree(entries, members[rest[owner[rest] == j]]) for j in range(len(chosen))],
        np.stack([d.min(axis=1) for d in inside], axis=1), np.stack([d.max(axis=1) for d in inside], axis=1))


def search_tree(node: SplitNode, entries: np.ndarray, queries: np.ndarray, rows: np.ndarray,
                best: np.ndarray, code: np.ndarray) -> None:
    """Improve ``best`` (squared distance) and ``code`` (entry) of the queries numbered ``rows``."""
    squared = squared_distances(queries[rows], entries[node.splits])
    for j, entry in enumerate(node.splits):
        better = (squared[:, j] < best[rows]) | ((squared[:, j] == best[rows]) & (entry < code[rows]))
        best[rows[better]], code[rows[better]] = squared[better, j], entry
    distance = np.sqrt(squared)
    for j, child in enumerate(node.children):
        if child is None:
            continue
        reach = np.sqrt(best[rows])[:, None] * (1 + ROUNDING)
        too_far = distance * (1 - ROUNDING) - reach > node.high[:, j] * (1 + ROUNDING)
        too_near = distance * (1 + ROUNDING) + reach < node.low[:, j] * (1 - ROUNDING)
        left = rows[~(too_far | too_near).any(axis=1)]
        if len(left):
            search_tree(child, entries, queries, left, best, code)


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray, trees: list[SplitNode]) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every part of every vector and its squared distance; ``vectors`` is [row, part, position]."""
    codes = np.full(vectors.shape[:2], len(codebooks[0]), dtype=np.int64)
    errors = np.full(vectors.shape[:2], np.iinfo(np.int64).max, dtype=np.int64)
    for part, tree in enumerate(trees):
        best, code = errors[:, part].copy(), codes[:, part].copy()
        search_tree(tree, codebooks[part], np.ascontiguousarray(vectors[:, part]), np.arange(len(vectors)), best, code)
        errors[:, part], codes[:, part] = best, code
    return codes, errors


def batch_vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, parts, -1)


def learn_round(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, size, length = codebooks.shape
    trees = [build_tree(book) for book in codebooks]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, size), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch_vectors(batch, parts)
            codes, _ = nearest_entries(rows, codebooks, trees)
            for part in range(parts):
                belongs = (codes[:, part] == np.arange(size)[:, None]).astype(np.int64)
                sums[part] += belongs @ rows[:, part]
                counts[part] += belongs.sum(axis=1)
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(sums.size), "total": sums.ravel(), "members": np.repeat(counts.ravel(), length)})

    totals = (vectors.select("vector").mapInArrow(add_up, "place long, total long, members long")
              .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")))
    learned = codebooks.copy()
    for place, total, members in totals.filter("members > 0").collect():
        learned.flat[place] = int(total) // members
    return learned


def compress_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array [part, entry, position].

    The codes have columns ``key``, ``label``, code (two hexadecimal digits per part)
    and error (squared distance between the scaled vector and what its code stands
    for).  Components are multiplied by ``scale`` and rounded down.  The codebooks start
    as the parts of the ``size`` vectors with the smallest keys, fewer if there are
    fewer; an entry that nothing is near to stays as it is.

    Rows whose vector is null, empty or holds a null, NaN or infinite component have
    no code and are left out.  Repeated rows are each coded and counted.  Components
    too large for exact 64-bit distances count as the largest ones that fit.  An empty
    table gives an empty result and codebooks without entries.  Vectors of different
    lengths, or of a length that ``parts`` doesn't divide, are an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = table.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    lengths = usable.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if lengths[0] is None:
        empty = usable.select(key, label, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), dtype=np.int64)
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors need one length that {parts} divides; found {lengths[0]} to {lengths[1]}")
    most = float(math.isqrt(2**61 // lengths[0]))

    def whole(x):
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("long")

    vectors = materialize(usable.select(key, label, F.transform(vector, whole).alias("vector")), "whole-vectors")
    first = [row.vector for row in vectors.orderBy(key, "vector").limit(size).select("vector").collect()]
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = learn_round(vectors, codebooks)
    return encode_vectors(vectors, codebooks, key, label), codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, key: str, label: str) -> DataFrame:
    """Code and error of every row's whole-number ``vector``."""
    trees = [build_tree(book) for book in codebooks]
    kept = [vectors.schema[key], vectors.schema[label]]
    schema = StructType([*kept, StructField("code", StringType()), StructField("error", LongType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest_entries(batch_vectors(batch, len(codebooks)), codebooks, trees)
                texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch[key], batch[label], pa.array(texts), pa.array(errors.sum(axis=1))], names=schema.names)

    return vectors.mapInArrow(encode, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
