"""A trie of conversations by their turns, with totals of every subtree.

Conversations that begin alike share nodes, which tells how much of a corpus
repeats and what a cache of prefixes would save.  A node's identity is a 128-bit
hash of its turns and their places, made by a running window, so no conversation
is ever gathered.

Totals go from children to parents by time-forward processing: nodes are sorted
by level, deepest first, and each sends its total to its parent through a priority
queue that spills.  Nodes that few conversations pass are dealt to shards by the
topmost such node above them, so each shard holds whole subtrees of bounded size.
What remains is the top of the trie, whose size grows with the square root of the
input at most; the roots of the shards' subtrees send their totals into it.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import struct
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from factorgrid.session import materialize

LEAST_SHARED = 100
QUEUE_ITEMS = 200_000
ID_BLOCK = 1 << 14
NODE = ("node_a", "node_b")
PARENT = ("parent_a", "parent_b")


class SpillingQueue:
    """A priority queue of tuples of five whole numbers with at most ``most`` of them in memory.

    The rest lies in sorted runs in the scratch folder that Spark gives the task;
    they vanish with the task, which starts over if it is lost.
    """

    ITEM = struct.Struct("5q")

    def __init__(self, most: int = QUEUE_ITEMS):
        self.most, self.recent, self.runs = most, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.recent, item)
        if len(self.recent) > self.most:
            run = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for spilled in sorted(self.recent):
                run.write(self.ITEM.pack(*spilled))
            run.seek(0)
            self.recent = []
            self._advance(run, len(self.runs))

    def _advance(self, run, number: int) -> None:
        packed = run.read(self.ITEM.size)
        if packed:
            heapq.heappush(self.runs, (self.ITEM.unpack(packed), number, id(run), run))
        else:
            run.close()

    def pop_if(self, place: tuple) -> tuple | None:
        """The smallest item if it begins with ``place``."""
        spilled = bool(self.runs) and (not self.recent or self.runs[0][0] < self.recent[0])
        item = self.runs[0][0] if spilled else self.recent[0] if self.recent else None
        if item is None or item[:3] != place:
            return None
        if spilled:
            _, number, _, run = heapq.heappop(self.runs)
            self._advance(run, number)
        else:
            heapq.heappop(self.recent)
        return item


def pass_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up n_children, n_leaves and saved_tokens over subtrees.

    Rows come sorted by depth, deepest first, and then by node.  Their totals hold
    what was received from elsewhere.  A row marked ``top`` has its parent elsewhere.
    """
    queue = SpillingQueue()
    for batch in batches:
        columns = {name: batch[name].to_pylist() for name in (
            "depth", *NODE, *PARENT, "top", "own_saved", "n_children", "n_leaves", "saved_tokens")}
        totals = ([], [], [])
        for depth, a, b, parent_a, parent_b, top, own, children, leaves, saved in zip(*columns.values()):
            saved += own
            while received := queue.pop_if((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + received[3], saved + received[4]
            leaves = leaves if children else 1
            if not top:
                queue.push((1 - depth, parent_a, parent_b, leaves, saved))
            for values, value in zip(totals, (children, leaves, saved)):
                values.append(value)
        out = batch
        for name, values in zip(("n_children", "n_leaves", "saved_tokens"), totals):
            out = out.set_column(out.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield out


def conversation_paths(turns: DataFrame, turnless: DataFrame | None, conversation: str, turn: str,
                       role: str, text: str) -> DataFrame:
    """Every conversation's way from the root: a row per node, with its parent and whether it ends there."""
    role_text, content = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role_text).cast("string"), F.lit(":"), role_text, content))).alias("said"),
        F.length(content).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = said.withColumn("depth", F.row_number().over(order))
    own_a, own_b = F.xxhash64("depth", "said"), F.xxhash64("said", "depth")
    hashed = numbered.select("*", own_a.alias("own_a"), own_b.alias("own_b"), F.lead("depth").over(order).isNull().alias("ends"),
                             F.bit_xor(own_a).over(running).alias("node_a"), F.bit_xor(own_b).over(running).alias("node_b"))
    spoken = materialize(hashed.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), *NODE, F.col("node_a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
        F.col("node_b").bitwiseXOR(F.col("own_b")).alias("parent_b"), "chars", "ends"), "conversation-turns")
    zero = F.lit(0).cast("long")

    def at_root(conversations: DataFrame, ends: bool) -> DataFrame:
        return conversations.select("conv_id", *[zero.alias(c) for c in ("depth", *NODE, *PARENT, "chars")], F.lit(ends).alias("ends"))

    paths = spoken.unionByName(at_root(spoken.filter("depth = 1"), False))
    if turnless is not None:
        silent = turnless.select(F.col(conversation).cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        paths = paths.unionByName(at_root(silent.join(spoken.filter("depth = 1"), "conv_id", "left_anti"), True))
    return paths


def subtree_totals(nodes: DataFrame, paths: DataFrame, most_shared: int) -> DataFrame:
    """The nodes with n_children, n_leaves and saved_tokens of their subtrees, and their parent's conv_id.

    Nodes that more than ``most_shared`` conversations pass are the top of the
    trie: at most one in ``most_shared`` path rows, so they are small enough to
    go to every task.
    """
    zero = F.lit(0).cast("long")
    nodes = nodes.select("*", ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"),
                         *[zero.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    heavy = materialize(nodes.filter(F.col("n_convs") > most_shared), "trie-top")
    heavy_keys = F.broadcast(heavy.select(*NODE))
    heavy_parents = F.broadcast(heavy.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                                             F.col("conv_id").alias("parent_conv_id")))
    light_steps = paths.join(heavy_keys, list(NODE), "left_anti")
    shards = light_steps.filter("depth = 0").select("conv_id", F.struct(*NODE).alias("shard")).unionByName(
        light_steps.filter("depth > 0").join(heavy_parents, list(PARENT), "left_semi").select("conv_id", F.struct(*NODE).alias("shard")))
    order = [F.desc("depth"), *NODE]
    dealt = (nodes.filter(F.col("n_convs") <= most_shared).join(shards, "conv_id")
             .withColumn("top", F.struct(*NODE) == F.col("shard")).repartition("shard").drop("shard").sortWithinPartitions(*order))
    low = materialize(dealt.mapInArrow(pass_totals, dealt.schema), "trie-shards")
    sent = low.filter("top and depth > 0").groupBy(*PARENT).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    received = [F.coalesce(c, zero).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    top = (heavy.drop("n_children", "n_leaves", "saved_tokens")
           .join(sent.withColumnsRenamed(dict(zip(PARENT, NODE))), list(NODE), "left")
           .select(*[c for c in heavy.columns if c not in ("n_children", "n_leaves", "saved_tokens")], *received,
                   (F.col("depth") == 0).alias("top")).coalesce(1).sortWithinPartitions(*order))
    high = top.mapInArrow(pass_totals, top.schema)
    inner = low.filter("not top").join(
        low.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")),
        list(PARENT))
    outer = low.filter("top").unionByName(high)
    rooted = outer.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inner.unionByName(outer.filter("depth > 0").join(heavy_parents, list(PARENT))).unionByName(rooted)


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ids of the conversations that end at a node.

    Ids are joined in blocks first, and the blocks are read as a stream, so a node
    where very many conversations end needs no more memory than any other.
    """
    blocks = paths.filter("ends").groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield finished(done)
        if node:
            yield finished([(*node, state.hexdigest())])

    def finished(rows: list) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          names=[*NODE, "ends_sha256"])

    schema = StructType([StructField(c, LongType()) for c in NODE]).add("ends_sha256", "string")
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(digest, schema)


def build_trie(turns: DataFrame, turnless: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of a conversation, from the root that all share.

    Columns: conv_id (smallest of the conversations passing), depth, parent_conv_id
    (null at the root), n_convs (how many pass), n_children, n_leaves (childless nodes
    in the subtree), saved_tokens (code points that the subtree's nodes hold once
    instead of once per conversation), ends_sha256 (digest of the ids that end here).

    Conversation ids are whole numbers; rows without one are left out.  Turns are
    ordered by ``turn``, null first; rows of the same turn follow in the order of a
    digest of role and text, and repeated rows are turns of their own.  Null roles and
    texts count as empty.  ``turnless`` has the ids of conversations without turns,
    which end at the root.  Without conversations the result is empty.
    """
    paths = conversation_paths(turns, turnless, conversation, turn, role, text)
    nodes = materialize(paths.groupBy(*NODE).agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), *[F.max(c).alias(c) for c in PARENT]), "trie-nodes")
    passes = nodes.agg(F.sum("n_convs")).first()[0] or 0
    totals = subtree_totals(nodes, paths, max(LEAST_SHARED, math.isqrt(passes)))
    none = hashlib.sha256(b"").hexdigest()
    return totals.join(end_digests(paths), list(NODE), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
