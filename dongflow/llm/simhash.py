"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.llm.components import connected_components
from dongflow.llm.shared import checkpoint, texts

BITS = 64
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer.

    A bit is 1 if it is set in over half of the hashes of all word shingles,
    repeats included. Fewer words than a shingle has count as one shingle; no
    words at all give 0.
    """
    words = _WORD.findall(text.translate(_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [" ".join(words)]
    counts, hashes = np.zeros(BITS, np.int64), (xxhash.xxh64_intdigest(s, seed) for s in shingles)
    for start in range(0, n, 1 << 16):  # a very long text is counted piece by piece
        some = np.fromiter(hashes, np.dtype(">u8"), min(1 << 16, n - start))
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every row."""

    @F.pandas_udf("bigint")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return texts(docs).select("doc_id", bits("text").alias("bits"))


def _blocks(max_bits: int, shared: int) -> list[int]:
    """Bit masks: any two fingerprints within ``max_bits`` agree on at least one of them.

    The bits are cut into ``max_bits + shared`` blocks. Differing bits touch
    ``max_bits`` blocks at most, so a close pair agrees on ``shared`` of them; each
    mask covers one choice of so many blocks.
    """
    n = max_bits + shared
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int = 2, shared: int = 2, crowd: int = 64) -> DataFrame:
    """Links that connect all distinct ``bits`` within ``max_bits``: columns ``a`` and ``b``.

    Fingerprints meet on the blocks they share and the Hamming distance of each
    pair is then checked. A block value that more than ``crowd`` fingerprints hold
    would make a square of pairs. Those fingerprints meet instead on every value
    within half the distance of them: two are close exactly if their surroundings
    meet, and few fingerprints surround one value. There each is linked to the
    smallest one, so the links connect what is close without listing every pair.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(m).cast("bigint").alias("mask")) for i, m in enumerate(_blocks(max_bits, shared))])
    keyed = prints.select("bits", F.explode(masks).alias("m")).select(
        F.struct("m.block", F.col("bits").bitwiseAND(F.col("m.mask")).alias("value")).alias("key"), "bits"
    )
    crowded = checkpoint(keyed.groupBy("key").count().where(F.col("count") > crowd).select("key"))
    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_bits
    some = keyed.join(crowded, "key", "left_anti")
    a, b = some.toDF("key", "a"), some.toDF("key", "b")
    links = a.join(b, "key").where(F.col("a") < F.col("b")).where(near(F.col("a"), F.col("b"))).select("a", "b")
    if crowded.isEmpty():
        return links
    members = keyed.join(crowded, "key", "left_semi").select("bits").distinct()
    flips = [
        F.struct(F.lit(n).alias("flipped"), F.lit(f - (1 << BITS) if f >= 1 << (BITS - 1) else f).cast("bigint").alias("flip"))
        for n in range((max_bits + 1) // 2 + 1)
        for f in (sum(1 << i for i in chosen) for chosen in combinations(range(BITS), n))
    ]
    around = members.select("bits", F.explode(F.array(*flips)).alias("f")).select(
        "bits", "f.flipped", F.col("bits").bitwiseXOR(F.col("f.flip")).alias("value")
    )
    hubs = (
        around.groupBy("value")
        .agg(F.min(F.when(F.col("flipped") <= max_bits // 2, F.col("bits"))).alias("a"), F.collect_set("bits").alias("all"))
        .where((F.size("all") > 1) & F.col("a").isNotNull())
        .select("a", F.explode("all").alias("b"))
        .where("a <> b")
        .distinct()
    )
    return links.unionByName(hubs)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Null and blank texts
    have fingerprint zero and are linked like any others; equal texts always share
    a group; rows without a ``doc_id`` get a group but never name one. An empty
    table gives an empty result.
    """
    prints = checkpoint(fingerprints(docs, shingle_words))
    distinct = checkpoint(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = close_fingerprints(distinct.select("bits"), max_bits)
    groups = connected_components(links).toDF("bits", "group")
    # The smallest fingerprint names a group so far; its smallest doc_id shall.
    linked = checkpoint(distinct.join(groups, "bits"))
    names = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = checkpoint(
        distinct.join(linked.select("bits", "group"), "bits", "left").join(names, "group", "left")
        .select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
