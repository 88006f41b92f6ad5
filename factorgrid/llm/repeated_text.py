"""Removal of long byte strings that occur more than once in a corpus.

The search refines buckets of equal strings like a suffix sort does, but only as
far as the wanted length and only where it can matter.  Every string of the
wanted length has an anchor, its gram with the least hash, which is the same
wherever the string occurs.  Strings with the same anchor and nearly the same
offset to it form a cell.  A first round puts each cell into the bucket of the
bytes that all its strings share and refines it by the bytes around them: cells
alone in their bucket hold no repeat, equal ones hold nothing else.  Only the
cells of a bucket that splits go on to the next round, one of each kind, where
every string gets a bucket of its own.

Texts are handled in slices.  Bucket identifiers of a slice meet those of all
others by ranges of their hash, and the outcome returns to the slice.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from factorgrid.llm.text_batches import text_slices
from factorgrid.session import materialize

GRAM = 64
CELL = 112
SLICE_BYTES = 1 << 20
#: Bytes of text whose buckets meet in one task.
TEXT_PER_TASK = 32 << 20
BASE = 0x9E3779B97F4A7C15
ALONE, REPEATED, SPLIT = 0, 1, 2


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


class Slice:
    """Texts end to end, with hashes of any stretch of them."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        n = len(self.bytes) + 1
        if len(Slice.up) < n:
            Slice.up, Slice.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * Slice.up[:n - 1], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * Slice.down[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))

    def cells(self, length: int) -> tuple[np.ndarray, ...]:
        """Per cell: its text, the first and last string start, and the hashes of what its strings share and span."""
        empty = np.zeros(0, np.int64)
        grams = len(self.bytes) - GRAM + 1
        wide = length - GRAM + 1
        if grams < wide:
            return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
        at = np.arange(grams)
        # Least hash in every stretch of ``wide`` grams; the place in the low bits settles ties from the left.
        least = (self.hash(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        span = 1
        while 2 * span <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < wide:
            least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.arange(len(anchor))
        owner = np.searchsorted(self.ends, start, side="right")
        whole = start + length <= self.ends[np.minimum(owner, len(self.ends) - 1)]
        start, anchor, owner = start[whole], anchor[whole], owner[whole]
        if not len(start):
            return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
        number = (anchor - start) // CELL
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(start)] - 1
        anchor, number, owner = anchor[first], number[first], owner[first]
        latest, earliest = anchor - number * CELL, anchor - number * CELL - CELL + 1
        shared = self.hash(latest, earliest + length) + number.astype(np.uint64)
        left, right = np.maximum(earliest, self.starts[owner]), np.minimum(latest + length, self.ends[owner])
        spanned = self.hash(left, right) + ((latest - left) * 1009 + (right - latest)).astype(np.uint64) * np.uint64(BASE)
        return owner, start[first], start[last], shared, spanned


def refine_buckets(texts: DataFrame, tasks: int, read: Callable, settle: Callable, own_type: pa.DataType, schema: str) -> DataFrame:
    """One round: find how each slice's buckets fare among those of all slices.

    ``read`` turns a slice into what it needs later and two arrays, bucket and
    refined bucket per entry; the second may be None where buckets are final.  ``settle`` gets the former back with an outcome
    per entry: ALONE in its bucket, REPEATED (the refined bucket has another
    entry) or SPLIT (it has not, or it is the first of its refined bucket, and
    the bucket holds different ones).  SPLIT + REPEATED is both.  Equal
    entries of a slice go out once.
    """
    shift = np.uint64(64 - tasks.bit_length() + 1)
    own_names = ["slice", "own", "own_entries"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(text_slices(batches, "text", SLICE_BYTES)):
            own, bucket, refined = read(part)
            order = np.argsort(bucket) if refined is None else np.lexsort((refined, bucket))
            b = bucket[order]
            r = b if refined is None else refined[order]
            new = np.r_[True, (b[1:] != b[:-1]) | (r[1:] != r[:-1])] if len(b) else np.zeros(0, bool)
            entry = np.empty(len(b), np.int32)
            entry[order] = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            twice = (np.diff(np.r_[first, len(b)]) > 1).astype(np.uint8)
            cuts = np.searchsorted((b[first] >> shift).astype(np.int64), np.arange(1, tasks))
            pieces = [[x.tobytes() for x in np.split(a, cuts)] for a in (b[first], r[first], twice)]
            if refined is None:
                pieces[1] = [b""] * tasks
            name = f"{TaskContext.get().partitionId()}-{number}"
            home = zlib.crc32(name.encode()) % tasks
            place = lambda value, kind: pa.array([None] * home + [value] + [None] * (tasks - 1 - home), kind)
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * tasks), place(own, own_type), place(entry.tobytes(), pa.binary()),
                pa.array(np.arange(tasks, dtype=np.int32)), *[pa.array(p, pa.binary()) for p in pieces]],
                [*own_names, "hash_range", "buckets", "refined", "twice"]).filter(
                    pa.array([i == home or bool(x) for i, x in enumerate(pieces[0])]))

    def meet(table: pa.Table) -> pa.Table:
        read_all = lambda name, kind: [np.frombuffer(v.as_py(), kind) for v in table[name]]
        parts = read_all("buckets", np.uint64)
        b, twice = np.concatenate(parts), np.concatenate(read_all("twice", np.uint8))
        r = np.concatenate(read_all("refined", np.uint64))
        r = r if len(r) else b
        order = np.lexsort((r, b))
        b, r, twice = b[order], r[order], twice[order]
        outcome = np.zeros(len(b), np.uint8)
        if len(b):
            new_bucket = np.r_[True, b[1:] != b[:-1]]
            new = new_bucket | np.r_[True, r[1:] != r[:-1]]
            kind, bucket = np.cumsum(new) - 1, np.cumsum(new_bucket) - 1
            repeated = np.bincount(kind, 1 + twice)[kind] > 1
            split = np.bincount(bucket, new)[bucket] > 1
            outcome[order] = REPEATED * repeated + SPLIT * (split & new)
        pieces = np.split(outcome, np.cumsum([len(p) for p in parts])[:-1])
        return table.select([*own_names, "hash_range"]).append_column("outcomes", pa.array([p.tobytes() for p in pieces], pa.binary()))

    def back(table: pa.Table) -> pa.Table:
        table = table.sort_by("hash_range")
        home = next(i for i, v in enumerate(table["own"].is_valid().to_pylist()) if v)
        outcomes = np.frombuffer(b"".join(table["outcomes"].to_pylist()), np.uint8)
        return settle(table["own"][home].as_py(), outcomes[np.frombuffer(table["own_entries"][home].as_py(), np.int32)])

    own_sql = from_arrow_type(own_type).simpleString()
    carried = f"slice string, own {own_sql}, own_entries binary, hash_range int"
    return (texts.mapInArrow(deal, f"{carried}, buckets binary, refined binary, twice binary").groupBy("hash_range")
            .applyInArrow(meet, f"{carried}, outcomes binary").groupBy("slice").applyInArrow(back, schema))


def spans_of(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The union of stretches as separate spans in order; stretches that touch join."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return list(zip(starts[new].tolist(), reach[np.r_[np.flatnonzero(new)[1:] - 1, len(reach) - 1]].tolist()))


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """One row per document without the bytes of any ``length``-byte string that starts twice or more.

    Returns ``key``, n_bytes, n_removed, n_spans (separate removed stretches)
    and kept_sha256 (of the remaining bytes joined), and with ``keep_text`` the
    remaining bytes as ``kept``.  Strings are taken from the texts in UTF-8 as
    they come, never across texts; occurrences may overlap.  Null texts count as
    empty; a text under ``length`` bytes stays whole.  Rows that repeat lose what they share.  An empty table gives an empty result.
    """
    if length < 2 * CELL + GRAM:
        raise ValueError(f"length must be at least {2 * CELL + GRAM}")
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    id_type, id_sql = docs.select(key).limit(0).toArrow().schema.field(0).type, dict(rows.dtypes)["id"]
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = 1 << max(5, (size // TEXT_PER_TASK).bit_length())

    def read_cells(part: pa.RecordBatch) -> tuple:
        texts = part["text"].to_pylist()
        owner, _, _, shared, spanned = Slice(texts).cells(length)
        own = {"ids": part["id"].to_pylist(), "digests": [hashlib.sha256(t).digest() for t in texts],
               "sizes": [len(t) for t in texts], "cells": np.bincount(owner, minlength=len(texts)).tolist()}
        return own, shared, spanned

    def settle_cells(own: dict, outcomes: np.ndarray) -> pa.Table:
        parts = np.split(outcomes, np.cumsum(own["cells"])[:-1])
        return pa.table({"id": pa.array(own["ids"], id_type), "digest": pa.array(own["digests"], pa.binary()),
                         "n_bytes": pa.array(own["sizes"], pa.int64()),
                         "cells": pa.array([p.tobytes() if p.any() else None for p in parts], pa.binary())})

    cell_own = pa.struct({"ids": pa.list_(id_type), "digests": pa.list_(pa.binary()), "sizes": pa.list_(pa.int64()), "cells": pa.list_(pa.int64())})
    judged = materialize(refine_buckets(rows, tasks, read_cells, settle_cells, cell_own,
                                        f"id {id_sql}, digest binary, n_bytes long, cells binary"), "text-cells")
    # Of texts with equal cells only one goes on to the second round for all, so a repeated row needs the marks of all its copies.
    hit = judged.filter("cells is not null").groupBy("id", "digest").agg(F.collect_set("cells").alias("cells"))
    texts = rows.withColumn("digest", F.unhex(F.sha2("text", 256))).join(materialize(hit, "hit-texts"), ["id", "digest"])
    texts = materialize(texts.select("id", "text", "cells"), "repeating-texts")

    def read_strings(part: pa.RecordBatch) -> tuple:
        held = Slice(part["text"].to_pylist())
        _, first, last, _, _ = held.cells(length)
        outcomes = np.concatenate([np.bitwise_or.reduce([np.frombuffer(marks, np.uint8) for marks in copies])
                                   for copies in part["cells"].to_pylist()])
        ranges = [(first[(outcomes & flag) > 0], last[(outcomes & flag) > 0]) for flag in (REPEATED, SPLIT)]
        first, last = ranges[1]
        sizes = last - first + 1
        starts = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        buckets = held.hash(starts, starts + length)
        own = {"ids": part["id"].to_pylist(), "texts": held.texts, "known": np.stack(ranges[0]).tobytes(), "starts": starts.tobytes()}
        return own, buckets, None

    def settle_strings(own: dict, outcomes: np.ndarray) -> pa.Table:
        known = np.frombuffer(own["known"], np.int64).reshape(2, -1)
        found = np.frombuffer(own["starts"], np.int64)[(outcomes & REPEATED) > 0]
        starts, stops = np.r_[known[0], found], np.r_[known[1], found] + length
        order = np.argsort(starts, kind="stable")
        starts, stops, at, out = starts[order], stops[order], 0, []
        for content in own["texts"]:
            a, b = np.searchsorted(starts, [at, at + len(content)])
            spans = spans_of(starts[a:b] - at, stops[a:b] - at)
            edges = [0, *(x for s in spans for x in s), len(content)]
            kept = b"".join(content[i:j] for i, j in zip(edges[::2], edges[1::2]))
            out.append((len(content), len(content) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            at += len(content)
        columns = list(zip(*out))
        return pa.table([pa.array(own["ids"], id_type), *[pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    string_own = pa.struct({"ids": pa.list_(id_type), "texts": pa.list_(pa.binary()), "known": pa.binary(), "starts": pa.binary()})
    cut = refine_buckets(texts, tasks, read_strings, settle_strings, string_own,
                         f"id {id_sql}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    whole = judged.filter("cells is null").select("id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                                                  F.lower(F.hex("digest")).alias("kept_sha256"))
    if keep_text:
        kept = rows.join(whole.select("id").distinct(), "id", "left_semi").select("id", F.col("text").alias("kept")).dropDuplicates(["id"])
        whole = whole.join(kept, "id")
    return whole.unionByName(cut if keep_text else cut.drop("kept")).withColumnRenamed("id", key)
