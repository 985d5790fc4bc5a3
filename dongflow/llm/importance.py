"""Drawing documents that read like a target text, by hashed word features.

Every run of words falls into one of a fixed number of buckets. A bucket gains what it is more
frequent in the target text than among the documents, on a logarithmic scale, and a document
weighs the sum of its features' gains. Noise drawn from the document's id turns the highest
scores into a random sample by these weights.

Scores are ranked exactly by sorting with regular sampling: sorted runs give every so many-th
row, these rows give splitters, each segment between two splitters is merged by one task, and
the segments' counts turn places into ranks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint, texts, with_positions

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_WORD_BYTES = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))

#: Features whose gain a task remembers.
_REMEMBERED = 1_000_000

#: Samples that the runs give for each segment.
_SAMPLES = 32


def _read(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Number of words, and all runs of 1 to ``longest`` words, of every text."""
    for text in batch.column("text").cast(pa.binary()):
        words = text.as_py().translate(_WORD_BYTES).split()
        runs = words.copy()
        for length in range(2, longest + 1):
            runs += [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        yield len(words), runs


def bucket_counts(documents: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, "int64")
        for batch in batches:
            seen: Counter = Counter()
            for _, runs in _read(batch, longest):
                seen.update(runs)
            keys = np.fromiter(map(zlib.crc32, seen), "int64", len(seen)) % buckets
            np.add.at(totals, keys, np.fromiter(seen.values(), "int64", len(seen)))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    counted = texts(documents).select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, "int64")
    for bucket, n in counted.collect():
        found[bucket] = n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share rises from the documents to the target."""
    buckets = len(documents)
    ratio = (target + 1.0) * (documents.sum() + float(buckets)) / ((documents + 1.0) * (target.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype("int64")


class _KnownGains(dict):
    """The gain of each feature; the first features met are remembered."""

    def __init__(self, gains: np.ndarray):
        self.gains = gains.tolist()

    def __missing__(self, run: bytes) -> int:
        gain = self.gains[zlib.crc32(run) % len(self.gains)]
        if len(self) < _REMEMBERED:
            self[run] = gain
        return gain


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownGains(gains)
        for batch in batches:
            rows = [(words, len(runs), sum(map(known.__getitem__, runs))) for words, runs in _read(batch, longest)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*rows))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    docs = texts(documents)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def rank_by_regular_sampling(runs: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add each row's rank (from 1) by ``keys``, whole numbers without nulls, ascending.

    Every partition of ``runs`` must be sorted by ``keys`` and stored, so that reading it
    again gives the same rows. The driver sees a few rows for each segment and partition.
    """
    segments = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, runs.count() // (segments * _SAMPLES))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = sorted(map(tuple, runs.select(*keys, place.alias("_place")).where(F.col("_place") % step == step // 2).select(*keys).collect()))
    splitters = [samples[i * len(samples) // segments] for i in range(1, segments)] if samples else []

    @F.pandas_udf("int")
    def segment(*columns: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, row) for row in zip(*columns)], dtype="int32")

    exchanged = runs.repartitionById(segments, segment(*keys)).sortWithinPartitions(*keys)
    return with_positions(checkpoint(exchanged), name).withColumn(name, F.col(name) + 1)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by their likeness to ``target``.

    Returns for every row of ``documents`` its ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (null unless drawn). Words are runs of ASCII letters,
    digits and characters beyond ASCII; features are all runs of 1 to ``longest`` words. A null
    text has no features and weight 0. Equal scores rank by ``doc_id``, rows without one last;
    rows repeated with one id take ranks of their own. Without ``target`` texts all buckets are
    compared with an even share. Further columns are left out.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(_as_documents(target), buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    keys = ["_score", "_id", "_size"]
    scored = weigh_documents(documents, gains, longest).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumns({"_score": -F.col("score"), "_id": F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)), "_size": F.col("n_features")})
    runs = checkpoint(scored.sortWithinPartitions(*keys))
    enough = F.col("n_words") >= least_words
    ranked = rank_by_regular_sampling(runs.where(enough), keys, "rank")
    draws = percent * ranked.count() // 100
    rest = runs.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank"))).unionByName(rest).drop(*keys)


def _as_documents(target: DataFrame) -> DataFrame:
    return target.select(F.lit(None).cast("bigint").alias("doc_id"), "text")
