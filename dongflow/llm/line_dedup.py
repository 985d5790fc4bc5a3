"""Lines that many documents share, found with levelled runs of line hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint, texts

_BLANK = " \t\n\x0b\x0c\r"


def line_hash(line: Column, min_chars: int) -> Column:
    """16 bytes for a line's key: stripped, ASCII letters in lower case. Null for short keys."""
    key = F.translate(F.trim(line, F.lit(_BLANK)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key)))


class LineRuns:
    """Sorted runs of line hashes in levels, each line with its documents so far.

    ``add`` takes a batch of (``line``, ``doc_id``) rows; a document's lines must come
    in one batch. A run holds ``line``, ``n_docs`` and ``top_id`` (the largest
    ``doc_id``). Lines that a run has already settled, because enough documents and a
    larger id are known, are left out of the new run by a merge anti-join. When a
    level holds ``fan_out`` runs they are compacted into one of the next level, so
    that a batch meets few runs and each line is rewritten a logarithmic number of
    times. Runs lie in the shared checkpoint folder.
    """

    def __init__(self, min_docs: int = 3, fan_out: int = 4):
        self.min_docs, self.fan_out = min_docs, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        new = batch.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_id"))
        for run in self.runs():
            settled = run.where(F.col("n_docs") >= self.min_docs).select(F.col("line").alias("known"), F.col("top_id").alias("known_id"))
            new = new.join(settled, (F.col("line") == F.col("known")) & (F.col("top_id") <= F.col("known_id")), "left_anti")
        self._keep(new, 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(checkpoint(run.sortWithinPartitions("line")))
        if len(self.levels[level]) == self.fan_out:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._keep(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("top_id").alias("top_id"))

    def repeated(self) -> DataFrame:
        """``line`` and ``top_id`` of all lines that at least ``min_docs`` documents hold."""
        return self._merged(self.runs()).where(F.col("n_docs") >= self.min_docs).select("line", "top_id")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 6) -> DataFrame:
    """Drop lines that many documents share from all but the largest ``doc_id`` holding them.

    Lines are compared without the white space around them and without ASCII case;
    keys under ``min_chars`` code points always stay. Returns one row per input row:
    ``doc_id``, ``text`` (the lines that stay, joined by newlines), ``n_lines`` (before
    dropping) and ``n_dropped``. A null or empty text is one empty line. A line
    repeated inside one document counts once and goes or stays in all places. Rows
    that repeat a ``doc_id`` count as documents of their own. A row without a
    ``doc_id`` counts too and loses nothing.
    """
    rows = texts(docs).withColumn("lines", F.split("text", "\n"))
    keys = F.array_distinct(F.transform("lines", lambda x: line_hash(x, min_chars)))
    holders = checkpoint(rows.select("doc_id", F.explode(keys).alias("line")).where("line IS NOT NULL"))
    runs = LineRuns(min_docs)
    # The largest ids come first: they are the ones that keep a line.
    cuts = holders.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    for above, low in zip(edges, edges[1:]):
        part = holders if above is None else holders.where(F.coalesce(F.col("doc_id") <= above, F.lit(low is None)))
        runs.add(part if low is None else part.where(F.col("doc_id") > low))
    repeated = checkpoint(runs.repeated())
    drops = (
        holders.join(repeated, "line").where(F.col("doc_id") < F.col("top_id"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("drops"))
    )
    kept = F.when(F.col("drops").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.coalesce(F.array_contains("drops", line_hash(x, min_chars)), F.lit(False)))
    )
    return (
        texts(docs).join(drops, "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", kept)
        .select("doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("bigint").alias("n_lines"),
                (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"))
    )
