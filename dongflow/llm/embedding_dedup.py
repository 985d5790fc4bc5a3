"""Near-duplicate embeddings with a forest of random-projection trees."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.llm.components import connected_components
from dongflow.llm.shared import checkpoint


COARSE = "+"

#: Numbers in the vectors of one block at most, 32 MB in double precision.
_BLOCK_NUMBERS = 1 << 22


@dataclass
class Leaf:
    coarse: bool  # holds too many vectors, and the sample too few of them to fit further splits


@dataclass
class Split:
    plane: np.ndarray
    at: float
    below: Split | Leaf
    above: Split | Leaf


@dataclass
class Forest:
    """Trees of random planes; a vector within ``overlap`` of a plane goes to both sides."""

    trees: list[Split | Leaf]
    overlap: float

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, n_trees: int, leaf_rows: int, overlap: float, seed: int) -> Forest:
        """Recursive random splits of unit vectors drawn from ``rows`` of them."""
        rng = np.random.default_rng(seed)
        weight = rows / max(1, len(sample))

        def grow(x: np.ndarray) -> Split | Leaf:
            here = len(x) * weight
            if here > leaf_rows and len(x) >= 16:
                for _ in range(3):
                    a, b = x[rng.choice(len(x), 2, replace=False)]
                    size = np.linalg.norm(a - b)
                    if size:
                        plane = (a - b) / size
                        side = x @ plane
                        at = float(np.median(side))
                        below, above = x[side <= at + overlap], x[side >= at - overlap]
                        if len(below) ** 2 + len(above) ** 2 <= 0.9 * len(x) ** 2:  # else the split saves no comparisons
                            return Split(plane, at, grow(below), grow(above))
                return Leaf(coarse=False)  # a crowd that planes do not part
            return Leaf(coarse=here > leaf_rows and len(sample) < rows)

        return cls([grow(sample) for _ in range(n_trees)] if len(sample) else [Leaf(coarse=True)] * n_trees, overlap)

    def leaves(self, x: np.ndarray) -> list[list[str]]:
        """The names of all leaves that hold each row of ``x``; those of coarse leaves end in ``COARSE``."""
        found: list[list[str]] = [[] for _ in x]

        def visit(node: Split | Leaf, rows: np.ndarray, name: str) -> None:
            if not len(rows):
                return
            if isinstance(node, Split):
                side = x[rows] @ node.plane - node.at
                visit(node.below, rows[side <= self.overlap], name + "0")
                visit(node.above, rows[side >= -self.overlap], name + "1")
                return
            for row in rows:
                found[row].append(name + (COARSE if node.coarse else "."))

        for i, tree in enumerate(self.trees):
            visit(tree, np.arange(len(x)), f"{i}:")
        return found


def spill(width: int, least: float, share: float) -> float:
    """How far from a plane vectors go to both sides.

    Two vectors of cosine ``least`` differ along a random direction by about their distance
    over the root of their ``width``; ``share`` of that is the overlap. Projections shrink
    with the width as well, so wide vectors split like narrow ones.
    """
    return share * float(np.sqrt((2 - 2 * least) / width))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, "float64") for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers would not fit
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def split_coarse_leaves(placed: DataFrame, leaf_rows: int, least: float, overlap: float, split_rows: int) -> DataFrame:
    """``placed`` with the leaves of a tree of its own in place of each coarse leaf.

    The vectors of a leaf are shared out in chunks of up to about ``split_rows``. The first
    chunk also goes to the tasks of all others, so that each fits the same tree on it and then
    places its own vectors. No task holds more than two chunks, however large the leaf. Leaves
    of the new tree may be coarse in turn if one chunk is too small a part of the old leaf.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        leaf, n, rows = rows["leaf"].iloc[0], rows["n"].iloc[0], rows.sort_values("vec_id")
        x, first = unit_vectors(rows["embedding"]), (rows["chunk"] == 0).to_numpy()
        fitted = x[first]
        tree = Forest.fit(fitted, n, 1, leaf_rows, spill(x.shape[1], least, overlap), zlib.crc32(leaf.encode()))
        own = (rows["chunk"] == rows["task"]).to_numpy()
        return pd.DataFrame({"vec_id": rows["vec_id"][own], "finer": [[leaf + name for name in names] for names in tree.leaves(x[own])]})

    coarse = lambda name: F.endswith(name, F.lit(COARSE))
    members = placed.select("vec_id", "embedding", F.explode(F.filter("leaves", coarse)).alias("leaf"))
    sizes = placed.select(F.explode(F.filter("leaves", coarse)).alias("leaf")).groupBy("leaf").agg(F.count("*").alias("n"))
    chunks = F.ceil(F.col("n") / split_rows)
    chunk = F.pmod(F.xxhash64("vec_id", "leaf"), chunks)
    tasks = F.when(F.col("chunk") == 0, F.sequence(F.lit(0).cast("bigint"), chunks - 1)).otherwise(F.array("chunk"))
    shared = members.join(sizes, "leaf").withColumn("chunk", chunk).withColumn("task", F.explode(tasks))
    finer = shared.groupBy("leaf", "task").applyInPandas(split, "vec_id bigint, finer array<string>")
    finer = finer.groupBy("vec_id").agg(F.flatten(F.collect_list("finer")).alias("finer"))
    leaves = F.concat(F.filter("leaves", lambda name: ~coarse(name)), F.coalesce("finer", F.array().cast("array<string>")))
    return placed.join(finer, "vec_id", "left").select("vec_id", "embedding", leaves.alias("leaves"))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` once the groups of each ``a`` and ``b`` are one; a group's root is its first row."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if (high == low).all():
            return root
        to = np.arange(len(root))
        np.minimum.at(to, high, low)
        while (to[to] != to).any():
            to = to[to]
        root = to[root]


def compare_leaf(rows: pd.DataFrame, least: float, tile: int = 1024) -> pd.DataFrame:
    """Links among the rows of one leaf, or between two blocks of it: ``vec_id``, ``n_links`` and ``root``.

    A pair that shares several leaves counts in the first of them only. ``root`` is the
    smallest id that links inside this leaf reach. Rows are compared ``tile`` by ``tile``, so
    memory grows with the rows and not with their pairs.
    """
    rows = rows.sort_values("vec_id")
    leaf, first, second = rows["leaf"].iloc[0], rows["first"].iloc[0], rows["second"].iloc[0]
    x, block = unit_vectors(rows["embedding"]), rows["block"].to_numpy()
    tiles = lambda of: [part for i in range(0, len(of), tile) if len(part := of[i : i + tile])]
    left, right = tiles(np.flatnonzero(block == first)), tiles(np.flatnonzero(block == second))

    earlier = [[name for name in names if name < leaf] for names in rows["leaves"]]
    places = {name: i for i, name in enumerate(sorted({n for names in earlier for n in names}))}

    def members(part: np.ndarray) -> np.ndarray:
        member = np.zeros((len(part), len(places)), "float32")
        for i, row in enumerate(part):
            member[i, [places[n] for n in earlier[row]]] = 1
        return member

    n_links, root = np.zeros(len(rows), "int64"), np.arange(len(rows))
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if first == second and j < i:
                continue
            linked = x[a] @ x[b].T >= least
            if first == second and i == j:
                linked = np.triu(linked, 1)
            if not linked.any():
                continue
            apart = np.nonzero(linked & (root[a][:, None] != root[b]))
            root = _joined(root, a[apart[0]], b[apart[1]])
            if places:
                some, other = linked.any(axis=1), linked.any(axis=0)
                linked[np.ix_(some, other)] &= members(a[some]) @ members(b[other]).T == 0
            n_links[a] += linked.sum(axis=1)
            n_links[b] += linked.sum(axis=0)
    touched = np.bincount(root, minlength=len(rows))[root] > 1
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids[touched], "n_links": n_links[touched], "root": ids[root[touched]]})


def _forests(usable: DataFrame, large: DataFrame, sample_rows: int, fit: Callable[[np.ndarray, int], Forest]) -> dict[str, Forest]:
    """A forest for each ``own`` group named in ``large``, fitted by Spark's tasks on about ``sample_rows`` of its vectors."""

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        forest = fit(unit_vectors(rows.sort_values("vec_id")["embedding"]), int(rows["n"].iloc[0]))
        return pd.DataFrame({"own": [rows["own"].iloc[0]], "forest": [pickle.dumps(forest)]})

    sample = usable.join(F.broadcast(large), "own").where(F.pmod(F.xxhash64("vec_id"), "n") < sample_rows)
    return {r.own: pickle.loads(r.forest) for r in sample.groupBy("own").applyInPandas(grow, "own string, forest binary").collect()}


def meetings(usable: DataFrame, least: float, n_trees: int, leaf_rows: int, overlap: float, sample_rows: int, split_rows: int, block_rows: int, seed: int) -> DataFrame:
    """Every vector once for each pair of blocks (``leaf``, ``first``, ``second``) in which it meets others.

    ``usable`` has ``vec_id``, ``embedding`` and ``own``, the name of the group that a vector may link with.
    """
    kind, width = usable.schema["embedding"].dataType.simpleString(), F.size("embedding")
    fit = lambda x, n: Forest.fit(x, n, n_trees, leaf_rows, spill(x.shape[1], least, overlap), seed)
    large = checkpoint(usable.groupBy("own").agg(F.count("*").alias("n")).where(F.col("n") > n_trees * leaf_rows))
    if large.isEmpty():
        placed = usable.select("vec_id", "embedding", F.array("own").alias("leaves"))
    else:
        unfitted = {r.own: Forest([Leaf(coarse=True)] * n_trees, 0.0) for r in large.collect()}
        forests = unfitted | _forests(usable, large, sample_rows, fit)  # a small sample may miss a group

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for own, part in batch.groupby("own"):
                    found = forests[own].leaves(unit_vectors(part["embedding"])) if own in forests else [[""]] * len(part)
                    yield part[["vec_id", "embedding"]].assign(leaves=[[own + name for name in names] for names in found])

        placed = checkpoint(usable.mapInPandas(place, f"vec_id bigint, embedding {kind}, leaves array<string>"))
        while not placed.where(F.exists("leaves", lambda name: F.endswith(name, F.lit(COARSE)))).isEmpty():
            placed = checkpoint(split_coarse_leaves(placed, leaf_rows, least, overlap, split_rows))
    members = placed.select(width.alias("width"), F.explode("leaves").alias("leaf"))
    fitting = F.least(F.lit(block_rows), F.ceil(F.lit(_BLOCK_NUMBERS) / F.max("width")))
    crowds = checkpoint(members.groupBy("leaf").agg(F.count("*").alias("count"), fitting.alias("fitting")).where(F.col("count") > 1).select("leaf", F.ceil(F.col("count") / F.col("fitting")).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("first"), F.greatest(i, "block").alias("second")))
    return (
        placed.withColumn("leaf", F.explode("leaves")).join(crowds, "leaf").withColumn("block", block)
        .withColumn("pair", F.explode(pairs))
        .select("leaf", "pair.first", "pair.second", "block", "vec_id", "embedding", "leaves")
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    n_trees: int = 6,
    leaf_rows: int = 25_000,
    overlap: float = 0.64,
    sample_rows: int = 20_000,
    split_rows: int = 20_000,
    block_rows: int = 25_000,
    seed: int = 11,
) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``least``.

    Vectors of one label and length meet all others of theirs if they are at most ``n_trees``
    times ``leaf_rows``: trees would copy each of them more often than that comparison does.
    Larger labels get a forest of their own. Each tree splits the vectors again and again on random planes, and
    vectors near a plane go to both sides (``overlap``, see :func:`spill`). Vectors meet only inside leaves; each pair is
    checked there in double precision, so no link is wrong, and with several trees few
    are missed. The first planes are fitted on about ``sample_rows`` vectors; leaves that
    are still too large are split by planes fitted on about ``split_rows`` of their own, again
    and again if need be. What meets is compared in pairs of blocks of about ``block_rows`` vectors
    by several tasks, in smaller blocks if vectors are long.

    Returns one row per ``vec_id``: ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` that links reach, itself included) and
    ``kept`` (whether it is that one). Vectors that are null, empty, all zero or hold
    null or non-finite numbers, and vectors without a label, link with nothing. Of rows
    that repeat a ``vec_id`` the greatest counts; rows without one are left out. Vectors
    of different lengths never link.
    """
    if split_rows < 100:
        raise ValueError("split_rows must be 100 or more: planes need some vectors to be fitted on")
    # Single precision takes half the room in shuffles; tasks compute in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(vectors["vec_id"], vectors["label"], vectors["embedding"].cast(kind).alias("embedding")).where("vec_id IS NOT NULL")
    rows = rows.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")
    fine = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = checkpoint(rows.withColumn("fine", F.coalesce(fine & F.col("label").isNotNull(), F.lit(False))))
    usable = rows.where("fine").select("vec_id", "embedding", F.concat_ws("/", F.size("embedding").cast("string"), F.col("label").cast("string"), F.lit("")).alias("own"))
    spread = meetings(usable, least, n_trees, leaf_rows, overlap, sample_rows, split_rows, block_rows, seed)
    links = checkpoint(
        spread.groupBy("leaf", "first", "second").applyInPandas(lambda part: compare_leaf(part, least), "vec_id bigint, n_links bigint, root bigint")
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("vec_id", "component_id")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
