"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in random order, as often as the mix may repeat them. A
document's virtual finish time is the number of words of its queue up to its end, divided by
the source's target. Sorted by this time, documents of all sources interleave so that any
stretch of the mix holds each source by its weight. At time 1 every source has given its
target and the mix has reached its budget; there it is truncated, within a document if need be.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], budget: float, most: int) -> dict[str | None, float]:
    """Share ``budget`` by weight; no target passes ``most`` times its source's size.

    What a source cannot take goes to the others by weight. Sources without a weight get 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    sharing = [s for s in sizes if weights.get(s, 0) > 0]
    while sharing:
        level = budget / sum(weights[s] for s in sharing)
        full = [s for s in sharing if level * weights[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * weights[s] for s in sharing}
        targets |= {s: float(most * sizes[s]) for s in full}
        budget -= sum(targets[s] for s in full)
        sharing = [s for s in sharing if s not in full]
    return targets


def _words_before(rows: DataFrame, group: list[str], slot: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``words`` of the rows ahead in the same group, by ``slot`` and then ``order``.

    Slots are summed first, so that a window holds the rows of one slot, or one row for each slot.
    """
    ahead = (Window.unboundedPreceding, -1)
    slots = rows.groupBy(*group, slot).agg(F.sum("words").alias("_slot"))
    before = Window.partitionBy(*group).orderBy(slot).rowsBetween(*ahead)
    slots = slots.select(*group, slot, F.coalesce(F.sum("_slot").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, slot).orderBy(*order).rowsBetween(*ahead)
    placed = rows.join(slots, [*group, slot]).withColumn(name, F.col("_before") + F.coalesce(F.sum("words").over(within), F.lit(0)))
    return placed.drop("_before")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float], percent: int = 150, most: int = 2, seed: int = 2024) -> DataFrame:
    """Mix ``percent`` of all words, with each document ``most`` times at most.

    Returns for every row of ``documents`` its ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target``, the words ``taken`` (repeats counted) and
    ``places``: for each time that the document is taken, the number of words of the mix
    before it. Only the last document of a source is cut short. A null source is a source of
    its own, a null or empty text has no words, repeated rows are documents of their own, and
    rows with equal ids are shuffled by size. Further columns are left out.

    The driver holds one number for each source, as the weights do.
    """
    spark = documents.sparkSession
    docs = checkpoint(documents.select("doc_id", "source", word_count(documents["text"]).alias("size")).withColumn("row", F.monotonically_increasing_id()))
    found = {r.source: (r.size, r.rows) for r in docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = {s: found[s][0] for s in names}
    targets = source_targets(sizes, weights, percent * sum(sizes.values()) / 100, most)

    slots = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = slots / max(1, sum(rows for _, rows in found.values()))
    queues = spark.createDataFrame(
        [(s, i, sizes[s], targets[s], int(found[s][1] * share) + 1) for i, s in enumerate(names)],
        "source string, queue int, source_size bigint, target double, slots int",
    )
    docs = docs.alias("d").join(queues.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))).drop(F.col("q.source"))

    queued = docs.select("*", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("time"), F.col("size").alias("words"))
    queued = queued.where((F.col("size") > 0) & (F.col("time") * F.col("source_size") < F.col("target")))
    queued = queued.withColumn("drawn", F.xxhash64(F.lit(seed), "time", "doc_id"))
    queued = queued.withColumn("slot", F.col("time") * F.col("slots") + F.floor((F.col("drawn") / 2.0**64 + 0.5) * F.col("slots")))
    queued = _words_before(queued, ["queue"], "slot", ["time", "drawn", "doc_id", "size", "row"], "start")

    finish = F.least(F.lit(1.0), (F.col("start") + F.col("size")) / F.col("target"))
    taken = queued.withColumn("finish", finish).withColumn("words", F.least("size", F.round(F.col("finish") * F.col("target")).cast("bigint") - F.col("start")))
    taken = taken.where(F.col("words") > 0).select("row", "words", "finish", "queue", "time", F.floor(F.col("finish") * slots).alias("slot"))
    mixed = _words_before(taken, [], "slot", ["finish", "queue", "time", "row"], "place")

    per_row = mixed.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("place")).alias("places"))
    return docs.join(per_row, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), F.coalesce("places", F.array().cast("array<bigint>")).alias("places"),
    )
