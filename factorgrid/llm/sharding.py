"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns several virtual nodes on a ring of hash cells.  A row hashes
to a cell and belongs to the next node clockwise.  A shard takes rows only up
to its share of the total, and rows that find their shard full continue
clockwise to the next node whose shard has room.  Shares add up to the number
of rows and differ by one at most, so balance is exact, while most rows stay
on the shard their hash names when the number of shards changes.

The ring has a fixed number of cells.  Only the row count of each cell
reaches the driver, which turns them into ranges of positions within cells;
Spark numbers the rows of each cell and looks their range up.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_CELLS = 1 << 14
VIRTUAL_NODES = 64
PLAN_SCHEMA = "ring_cell int, from_rank long, to_rank long, shard int, first_slot long"


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[tuple[int, int]]:
    """The virtual nodes as (cell, shard) in ring order."""
    return sorted((zlib.crc32(f"shard {s} node {v}".encode()) % cells, s)
                  for s in range(shards) for v in range(virtual_nodes))


def fill_ring(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
              cells: int = RING_CELLS) -> list[tuple[int, int, int, int, int]]:
    """Deal each cell's rows to shards: (cell, from rank, to rank, shard, first slot).

    Walks the ring clockwise with the rows that found no room so far.  The
    shares hold all rows, so two laps place every one.
    """
    nodes = ring_nodes(shards, virtual_nodes, cells)
    places = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    arriving: list[list[tuple[int, int, int]]] = [[] for _ in nodes]
    for cell in sorted(counts):
        arriving[bisect.bisect_left(places, cell) % len(nodes)].append((cell, 0, counts[cell]))
    plan, waiting = [], []
    for step in range(2 * len(nodes)):
        shard = nodes[step % len(nodes)][1]
        if step < len(nodes):
            waiting = arriving[step] + waiting
        rest = []
        for cell, start, stop in waiting:
            taken = min(room[shard] - used[shard], stop - start)
            if taken:
                plan.append((cell, start, start + taken, shard, used[shard]))
                used[shard] += taken
            if start + taken < stop:
                rest.append((cell, start + taken, stop))
        waiting = rest
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int, order: tuple[str, ...] = (),
                  virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a gapless position within the shard.

    Counts per shard differ by one at most.  Rows of one cell are numbered by
    the hash of ``key``, then ``key``, then the ``order`` columns that tell
    rows with the same key apart; rows equal in all of them are
    interchangeable.  Null keys share one cell.  An empty table gives an empty
    result.  Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    hashed = F.xxhash64(F.col(key))
    cell = F.pmod(hashed, F.lit(cells)).cast("int")
    # At most one row per cell of the ring.
    counts = {r[0]: r[1] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    plan = spark.createDataFrame(fill_ring(counts, shards, virtual_nodes, cells), PLAN_SCHEMA)
    ranked = rows.drop("shard", "slot", "ring_cell", "ring_rank").withColumn("ring_cell", cell)
    in_cell = Window.partitionBy("ring_cell").orderBy(hashed, F.col(key), *[F.col(c) for c in order])
    ranked = ranked.withColumn("ring_rank", F.row_number().over(in_cell) - 1)
    # The plan has at most one range per cell plus one per node and lap.
    met = (ranked["ring_cell"] == plan["ring_cell"]) & (F.col("ring_rank") >= plan["from_rank"]) \
        & (F.col("ring_rank") < plan["to_rank"])
    return (ranked.join(F.broadcast(plan), met)
            .withColumn("slot", F.col("first_slot") + F.col("ring_rank") - F.col("from_rank"))
            .select(*[ranked[c] for c in ranked.columns if c not in ("ring_cell", "ring_rank")], "shard", "slot"))
