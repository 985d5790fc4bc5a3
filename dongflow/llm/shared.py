"""What the corpus operators share: input columns, checkpoints, row positions."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.sources import storage


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and whole ``text`` of every row; a null text is an empty one.

    Other columns are left behind here, so they cannot clash with an
    operator's own.
    """
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))


def shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster shares, as ``spark.checkpoint.dir`` names it.

    A session on one machine that names none gets a fresh temporary folder; on a
    cluster, where such a folder would not be shared, that is an error.
    """
    if not storage.has_checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return storage.session_work_dir(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that lost executors cost nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_positions(df: DataFrame, name: str) -> DataFrame:
    """Add each row's position (from 0) in a checkpointed DataFrame, in partition order.

    Rows are counted per partition; the partitions' bases are the running sums of
    those counts, one number for each partition.
    """
    part = F.spark_partition_id()
    counts = dict(df.groupBy(part.alias("part")).count().collect())
    total, bases = 0, []
    for i in range(max(counts, default=-1) + 1):
        bases.append(total)
        total += counts.get(i, 0)
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    base = F.element_at(F.lit(bases or [0]).cast("array<bigint>"), part + 1)
    return df.withColumn(name, base + row)
