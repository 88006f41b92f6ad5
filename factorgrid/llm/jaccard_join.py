"""Exact Jaccard self-join of documents by metric regions.

The distance of two documents is one minus the Jaccard similarity of their
word shingles, a metric.  Unrelated texts lie at distance one from each other,
so documents alone make poor pivots for a first split: the pivots are single
shingles.  A document is nearest to the shingles it contains, equally near to
each; ties go to the rarest shingle, whose Voronoi region is the document's
home.  By the triangle inequality a link can only cross into regions of the
document's next rarest shingles, as many as a linked document may lack, so the
document is copied into that window of regions.  Shingles that no other
document has come first, and a document whose window holds only those is linked with nothing.

Inside a region one document becomes its pivot and every member is compared
with it.  Members near the pivot are connected through it; the others are compared
again in full, together with those members that the triangle inequality cannot
separate from them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.llm.components import connected_components
from factorgrid.llm.exact_dedup import drop_repeated_rows
from factorgrid.llm.text_batches import text_slices
from factorgrid.session import materialize

#: A shingle in this many documents of a slice is sent once with their number.
FREQUENT = 64
#: Bytes of text whose shingles meet in one task.
TEXT_PER_TASK = 8 << 20
REMEMBERED = 200_000
#: Documents of a block that is compared in one task.
BLOCK = 1024


class Shingles:
    """Hashes the distinct word shingles of texts."""

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ascending hashes of each text's shingles; a text with fewer words is one shingle."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [t.lower().split() for t in texts]
        new = {w for ws in split for w in ws}.difference(self.known)
        self.known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        found = []
        for ws in split:
            words = np.fromiter(map(self.known.__getitem__, ws), np.uint64, len(ws))
            width = min(self.width, len(ws))
            h = np.full(len(ws) - width + 1 if width else 0, width, np.uint64)
            for k in range(width):
                h = (h ^ words[k:k + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(32)
            found.append(np.unique(h))
        return found


def pack(hashes: np.ndarray) -> bytes:
    return hashes.tobytes()


def unpack(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, np.uint64)


def window_size(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """In how many regions a document with ``n`` shingles must appear: one more than a linked one may lack of them."""
    return n - -(-percent * n // 100) + 1


def shingle_windows(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: id, n, digest of its set, regions, shared shingles and heft.

    Regions and shared shingles are empty for documents that can't have a
    link to a different set.  Heft is higher for documents made of widely
    shared shingles; those make good pivots.  Texts are read in slices; the
    shingles of each slice meet those of all others by ranges of their hash,
    and the number of documents found there returns to the slice.  A shingle
    that many documents of a slice have goes there and back once for all.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = 1 << max(6, (size // TEXT_PER_TASK).bit_length())
    shift = np.uint64(64 - tasks.bit_length() + 1)
    key_type = dict(texts.dtypes)["id"]
    slice_fields = {"ids": f"array<{key_type}>", "sizes": "binary", "digests": "array<binary>", "often": "binary", "often_owners": "binary"}
    dealt_fields = {"slice": "string", **slice_fields, "hash_range": "int", "hashes": "binary", "owners": "binary",
                    "sums": "binary", "sum_rows": "binary"}
    met_fields = {"slice": "string", **slice_fields, "hashes": "binary", "owners": "binary", "rows": "binary",
                  "sums": "binary", "sum_rows": "binary"}
    schema = lambda fields: ", ".join(f"{name} {kind}" for name, kind in fields.items())
    most = np.iinfo(np.uint16).max

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for number, part in enumerate(text_slices(batches, "text", most_rows=most)):
            sets = shingles.sets(part["text"].to_pylist())
            hashes = np.concatenate(sets)
            owners = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
            rows = np.diff(np.r_[starts, len(hashes)])
            often = np.repeat(rows >= FREQUENT, rows)
            columns = []
            for h, second in ((hashes[~often], owners[~often]), (hashes[starts[rows >= FREQUENT]], rows[rows >= FREQUENT])):
                cuts = np.searchsorted((h >> shift).astype(np.int64), np.arange(1, tasks))
                columns += [[pack(x) for x in np.split(h, cuts)], [x.tobytes() for x in np.split(second, cuts)]]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            own = [part["id"].to_pylist(), np.array([len(s) for s in sets], np.int64).tobytes(), digests,
                   pack(hashes[often]), owners[often].tobytes()]
            # What only the slice itself needs travels with one of its rows.
            name = f"{TaskContext.get().partitionId()}-{number}"
            home = zlib.crc32(name.encode()) % tasks
            types = [pa.list_(part["id"].type), pa.binary(), pa.list_(pa.binary()), pa.binary(), pa.binary()]
            filled = pa.array([i == home or bool(columns[0][i] or columns[2][i]) for i in range(tasks)])
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * tasks, pa.string()),
                *[pa.array([None] * home + [value] + [None] * (tasks - 1 - home), kind) for value, kind in zip(own, types)],
                pa.array(np.arange(tasks, dtype=np.int32)), *[pa.array(c, pa.binary()) for c in columns]], list(dealt_fields)).filter(filled)

    def meet(table: pa.Table) -> pa.Table:
        """Count the documents of each shingle and return the numbers; shingles of one document go no further."""
        parts, sums = ([unpack(h.as_py()) for h in table[name]] for name in ("hashes", "sums"))
        weights = [np.frombuffer(w.as_py(), np.int64) for w in table["sum_rows"]]
        every = np.concatenate(parts + sums)
        distinct, which = np.unique(every, return_inverse=True)
        rows = np.bincount(which, np.concatenate([np.ones(sum(map(len, parts)))] + weights), len(distinct))
        rows = np.minimum(rows, most).astype(np.uint16)[which]
        cuts = np.cumsum([len(x) for x in parts + sums])[:-1]
        rows = np.split(rows, cuts)
        own, of_sums = rows[:len(parts)], rows[len(parts):]
        owners = [np.frombuffer(o.as_py(), np.uint16) for o in table["owners"]]
        columns = ([pack(h[r > 1]) for h, r in zip(parts, own)], [o[r > 1].tobytes() for o, r in zip(owners, own)],
                   [r[r > 1].tobytes() for r in own], table["sums"].to_pylist(), [r.tobytes() for r in of_sums])
        return pa.table([table["slice"], *[table[n] for n in slice_fields], *[pa.array(c, pa.binary()) for c in columns]],
                        names=list(met_fields))

    def place(table: pa.Table) -> pa.Table:
        """Each document's window of regions, from how many documents have its shingles."""
        home = next(i for i, v in enumerate(table["ids"].is_valid().to_pylist()) if v)
        ids = table["ids"][home].values
        sizes = np.frombuffer(table["sizes"][home].as_py(), np.int64)
        joined = lambda name: b"".join(table[name].to_pylist())
        sums, sum_rows = unpack(joined("sums")), np.frombuffer(joined("sum_rows"), np.uint16)
        order = np.argsort(sums)
        often = unpack(table["often"][home].as_py())
        often_rows = sum_rows[order][np.searchsorted(sums[order], often)]
        hashes = np.r_[unpack(joined("hashes")), often]
        owners = np.r_[np.frombuffer(joined("owners"), np.uint16), np.frombuffer(table["often_owners"][home].as_py(), np.uint16)]
        rows = np.r_[np.frombuffer(joined("rows"), np.uint16), often_rows]
        order = np.lexsort((hashes, rows, owners))
        hashes, rows = hashes[order].view(np.int64), rows[order]
        ends = np.searchsorted(owners[order], np.arange(len(ids) + 1))
        regions, shared, heft = [], [], []
        for i, n in enumerate(sizes):
            own = hashes[ends[i]:ends[i + 1]]
            reach = window_size(int(n), percent) - (int(n) - len(own))
            regions.append(own[:max(reach, 0)])
            shared.append(own if reach > 0 else own[:0])
            heft.append(float(np.log2(rows[ends[i]:ends[i + 1]]).sum() / n) if reach > 0 and n else 0.0)
        lists = lambda arrays: pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)),
                                                        pa.array(np.concatenate(arrays)))
        return pa.table({"id": ids, "n": pa.array(sizes), "digest": table["digests"][home].values,
                         "regions": lists(regions), "shared": lists(shared), "heft": pa.array(heft)})

    return (texts.mapInArrow(deal, schema(dealt_fields)).groupBy("hash_range").applyInArrow(meet, schema(met_fields))
            .groupBy("slice").applyInArrow(place, f"id {key_type}, n long, digest binary, regions array<long>, "
                                                  "shared array<long>, heft double"))


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distance of every pair (id, pivot) whose sizes allow a link, and whether they link."""
    pivot_sets = sets.select(F.col("id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("shared").alias("pivot_shared"))
    met = F.size(F.array_intersect("shared", "pivot_shared"))
    union = F.col("n") + F.col("pivot_n") - F.col("met")
    return (pairs.join(sets.select("id", "n", "shared"), "id").join(pivot_sets, "pivot").withColumn("met", met)
            .select("id", "pivot", (1 - F.col("met") / union).alias("distance"), (100 * F.col("met") >= percent * union).alias("linked")))


def open_members(members: DataFrame, hubs: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """The members of each region that may still have a link the hub does not stand for: (region, id).

    Members linked to the hub are connected.  One of them is dropped when the
    triangle inequality keeps it apart from every member that is not linked to
    the hub: when its distance to the hub is less than theirs by more than a link's.
    """
    radius = 1 - percent / 100
    # A pair that was not compared differs too much in size to link.
    seen = (members.join(hubs.select("region", "pivot"), "region").filter("id != pivot").join(compared, ["id", "pivot"], "left")
            .select("region", "id", F.coalesce("linked", F.lit(False)).alias("linked"), F.coalesce("distance", F.lit(radius)).alias("distance")))
    nearest = (seen.groupBy("region").agg(F.min(F.when(~F.col("linked"), F.col("distance"))).alias("nearest"), F.count("*").alias("members"))
               .filter("nearest is not null and members > 1").select("region", "nearest"))
    return seen.join(nearest, "region").filter(~F.col("linked") | (F.col("distance") >= F.col("nearest") - radius - 1e-9)).select("region", "id")


def block_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect whatever links connect among the given sets, each pair compared exactly."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, rows = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = np.zeros((len(sets), len(sets)), np.float32)
    # Widely shared shingles are counted as a product of matrices, the others pair by pair.
    wide = np.flatnonzero(rows >= 32)
    column = np.full(len(rows), -1)
    column[wide] = np.arange(len(wide))
    for start in range(0, len(wide), 2048):
        inside = (column[shingle] >= start) & (column[shingle] < start + 2048)
        table = np.zeros((len(sets), min(2048, len(wide) - start)), np.float32)
        table[owners[inside], column[shingle[inside]] - start] = 1
        met += table @ table.T
    narrow = np.flatnonzero((rows[shingle] > 1) & (rows[shingle] < 32))
    narrow = narrow[np.argsort(shingle[narrow], kind="stable")]
    for step in range(1, 32):
        a, b = narrow[:-step], narrow[step:]
        same = shingle[a] == shingle[b]
        if not same.any():
            break
        np.add.at(met, (owners[a[same]], owners[b[same]]), 1)
        np.add.at(met, (owners[b[same]], owners[a[same]]), 1)
    linked = 100 * met >= percent * (sizes[:, None] + sizes[None, :] - met)
    np.fill_diagonal(linked, False)
    links, new = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        edge = [root] if new[root] else []
        new[root] = False
        while edge:
            at = edge.pop()
            found = np.flatnonzero(linked[at] & new)
            new[found] = False
            links += [(ids[at], ids[f]) for f in found]
            edge += found.tolist()
    return links


def region_links(members: DataFrame, sets: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all members of each region whom a chain of links connects.

    ``members`` has region, id, n and heft.  Every region is first compared
    with its hub, the member made of the most widely shared shingles.  Regions
    with members left open are joined with those they share members with and
    compared in full, in blocks: every two blocks of a large one meet in a task
    of their own, and small ones share tasks.
    """
    hubs = materialize(members.groupBy("region").agg(F.max(F.struct("heft", "n", "id")).alias("hub"))
                       .select("region", F.col("hub.id").alias("pivot"), F.col("hub.n").alias("pivot_n")), "region-hubs")
    near = F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * percent
    pairs = members.join(hubs, "region").filter("id != pivot").filter(near).select("id", "pivot").distinct()
    compared = materialize(compare(pairs, sets, percent), "hub-distances")
    links = compared.filter("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b"))

    left = materialize(open_members(members, hubs, compared, percent), "open-members")
    ties = left.join(left.groupBy("region").agg(F.min("id").alias("b")), "region").select(F.col("id").alias("a"), "b")
    clusters = materialize(connected_components(ties), "open-clusters")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members")) \
        .withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    bins = clusters.count() // block + 1
    # The clusters of a bin meet though they have no links with each other.
    dealt = (clusters.join(sizes, "component")
             .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)).cast("string"))
                         .otherwise(F.concat(F.lit("cluster "), F.col("component").cast("string"))))
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("node").alias("id"), "bin", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    kind = dict(members.dtypes)["id"]

    def meet(table: pa.Table) -> pa.Table:
        found = block_links(table["id"].to_pylist(), table["n"].to_numpy(), [np.array(v.values) for v in table["shared"]], percent)
        return pa.table([pa.array([x[i] for x in found], table["id"].type) for i in (0, 1)], names=["a", "b"])

    full = dealt.join(sets.select("id", "n", "shared"), "id").groupBy("bin", "low", "high").applyInArrow(meet, f"a {kind}, b {kind}")
    return links.unionByName(full)


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id.

    Documents link when the Jaccard similarity of their ``width``-word shingles
    is at least ``percent`` in a hundred; A-Z count as lower case and words end
    at ASCII white space.  A component is named by its smallest key.  Documents
    with the same shingles link, texts without words link with nothing, and rows
    that repeat a key share its component.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    placed = materialize(shingle_windows(texts, width, percent), "shingle-windows")
    same = materialize(placed.filter("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("rows")), "shingle-sets")
    first = placed.filter("size(regions) > 0").join(same.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    sets = materialize(first, "shared-shingles")
    entries = sets.select(F.explode("regions").alias("region"), "id", "n", "heft")
    # Regions with the same members need comparing once; members are told by two sums of hashes.
    sums = [F.sum(F.xxhash64(F.lit(seed), "id").cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    wanted = (entries.groupBy("region").agg(F.count("*").alias("members"), *sums).filter("members > 1")
              .groupBy("members", "sum1", "sum2").agg(F.min("region").alias("region")).select("region"))
    members = entries.join(materialize(wanted, "regions"), "region", "left_semi")
    groups = connected_components(region_links(members, sets, percent))
    named = same.join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select("digest", F.coalesce("component", "first").alias("component_id"))
    return placed.select("id", "n", "digest").join(materialize(named, "shingle-groups"), "digest", "left") \
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of every component, without repeated rows, columns unchanged."""
    groups = materialize(near_groups(docs, width, percent, key, text).select(key, "component_id"), "near-groups")
    others = materialize(groups.filter(F.col(key) != F.col("component_id")).select(key).distinct(), "near-copies")
    repeated = groups.groupBy(key).count().filter("count > 1").select(key)
    return drop_repeated_rows(docs.join(others, key, "left_anti").select(*docs.columns), repeated, key, text)
