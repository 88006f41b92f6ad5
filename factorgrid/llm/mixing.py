"""Mixing sources to target weights by hash thresholds.

Every source gets a share of the mix by its weight, at most a given number of
times its own size; what a capped source cannot take is shared again among
the others.  A source whose target is ``k`` and a fraction times its size is
taken ``k`` times whole, and once more for the documents whose hash lies below
a threshold.  The threshold comes from histograms of tokens per hash bucket:
only the bucket that the budget ends in is split further, until it holds one
document.  Documents are filtered by their hash and never sorted, and a larger
target takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorgrid.session import materialize

BUCKET_BITS = 10
HASH_BITS = 60


def share_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Targets by weight that add up to ``total``, none above ``most`` times its size.

    Where the caps cannot hold ``total``, every source gets its cap.
    """
    targets = {s: 0.0 for s in sizes}
    open_, left = {s for s in sizes if sizes[s] and weights[s] > 0}, float(total)
    while open_:
        weight = sum(weights[s] for s in sorted(open_, key=str))
        full = {s for s in open_ if left * weights[s] / weight >= most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else left * weights[s] / weight
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def find_thresholds(sized: DataFrame, budgets: dict) -> dict:
    """Per source the hash below which documents add up to its budget.

    ``sized`` has source, size and mix_hash.  Each pass sums tokens by source
    and hash bucket; it looks only at the buckets that budgets end in, and a
    last bucket with one hash is taken if that comes nearer to the budget.
    One pass returns at most 1,024 sums per source.
    """
    spark = sized.sparkSession
    done = {s: 0 for s, b in budgets.items() if b <= 0}
    edges = {s: (0, float(b)) for s, b in budgets.items() if b > 0}
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        if not edges:
            break
        width = 1 << bits
        # One row per source: where its open bucket starts.
        at = spark.createDataFrame([(s, e[0]) for s, e in edges.items()], "at_source string, start long")
        inside = sized.join(F.broadcast(at), F.col("source").eqNullSafe(F.col("at_source"))) \
            .filter((F.col("mix_hash") >= F.col("start")) & (F.col("mix_hash") < F.col("start") + F.lit(width << BUCKET_BITS)))
        sums = inside.groupBy("source", F.shiftright(F.col("mix_hash") - F.col("start"), bits).alias("bucket")).agg(
            F.sum("size").alias("tokens"), F.min("mix_hash").alias("low"), F.max("mix_hash").alias("high")).collect()
        buckets: dict = {s: [] for s in edges}
        for r in sums:
            buckets[r["source"]].append((r["bucket"], r["tokens"], r["low"], r["high"]))
        for s, found in buckets.items():
            start, left = edges.pop(s)
            for bucket, tokens, low, high in sorted(found):
                if tokens > left:
                    if low == high:
                        done[s] = high + 1 if tokens - left < left else low
                    else:
                        edges[s] = (start + bucket * width, left)
                    break
                left -= tokens
            else:
                done[s] = start + (width << BUCKET_BITS)
    return done


def mix_hash(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 64 - HASH_BITS)


def plan_mix(sized: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """One row per source: its size, target, whole copies and hash threshold.

    ``sized`` has source, size and mix_hash.  ``weights`` repeat over the
    sources in code point order, null last.
    """
    # One row per source; a mix names its sources, so they fit the driver.
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    by_source = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    targets = share_targets(sizes, by_source, total * sum(sizes.values()), most)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in order}
    below = find_thresholds(sized, {s: targets[s] - whole[s] * sizes[s] for s in order})
    return sized.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], whole[s], below[s]) for s in order],
        "plan_source string, plan_size long, plan_target double, plan_whole int, plan_below long")


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (1.0,), total: float = 1.0,
                most: float = 2.0, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """One row per document with how often the mix takes it.

    ``total`` is the mix's size as a share of all sizes.  Returns ``key``,
    source, size, source_size, target, copies and taken (copies times size).
    A document's hash depends on its key alone, so reruns agree; rows that
    repeat a key are taken together.  Documents without tokens are taken like
    their neighbours by hash and add nothing.  An empty table gives an empty
    result.
    """
    sized = materialize(docs.select(F.col(key), F.col(source).alias("source"), size.cast("long").alias("size"),
                                    mix_hash(key, seed).alias("mix_hash")), "mix-sizes")
    plan = plan_mix(sized, weights, total, most)
    copies = F.col("plan_whole") + (F.col("mix_hash") < F.col("plan_below")).cast("int")
    return (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
            .select(key, "source", "size", F.col("plan_size").alias("source_size"),
                    F.col("plan_target").alias("target"), copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def draw_mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (1.0,), total: float = 1.0,
             most: float = 2.0, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as it is taken, columns unchanged.

    Takes what ``mix_sources`` takes, with one more scan and no shuffle of texts.
    """
    sized = materialize(docs.select(F.col(source).alias("source"), size.cast("long").alias("size"),
                                    mix_hash(key, seed).alias("mix_hash")), "mix-sizes")
    plan = plan_mix(sized, weights, total, most)
    copies = F.col("plan_whole") + (mix_hash(key, seed) < F.col("plan_below")).cast("int")
    met = docs[source].eqNullSafe(plan["plan_source"])
    return (docs.join(F.broadcast(plan), met)
            .withColumn("plan_turn", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*[docs[c] for c in docs.columns]))
