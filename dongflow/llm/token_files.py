"""Token ids of a corpus as flat binary files with document offsets."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.llm.encoding import text_encoder
from dongflow.llm.shared import checkpoint, shared_dir, texts

_PARTS = "part int, file string, n_docs bigint, n_named bigint, n_tokens bigint, width int"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order; return the list of files.

    Each part of the id range becomes three flat little-endian files under
    ``folder``, which executors must share: ``.ids`` with the unsigned ids (16-bit
    where the vocabulary allows, else 32-bit), ``.offsets`` with the 64-bit start of
    every document and the end of the last, and ``.docs`` with the 64-bit ``doc_id``.
    ``end_id`` closes every document. A null text is an empty one.

    The list has ``part``, ``file`` (without ending), ``n_docs``, ``n_named`` (how many of them,
    from the first on, have a ``doc_id``), ``n_tokens``, ``width``
    (bytes of an id) and ``base``: the ids in all parts before, the running sum of the
    counts. A task that runs again writes files of its own, and the list names only
    those of the attempt that counted. Rows that repeat a ``doc_id`` stand side by
    side; rows without one come last, with 0 in its place.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        file = f"{part:06d}-{uuid.uuid4().hex}"
        n_docs = n_named = n_tokens = 0
        end = np.array([end_id], kind).tobytes()
        with store.open_output_stream(f"{root}/{file}.ids") as ids, store.open_output_stream(f"{root}/{file}.offsets") as offsets, store.open_output_stream(f"{root}/{file}.docs") as names:
            for batch in batches:
                names.write(batch["doc_id"].to_numpy("<i8").tobytes())
                starts = np.empty(len(batch), "<i8")
                for i, found in enumerate(encoder.encode(batch["text"].tolist())):
                    starts[i] = n_tokens
                    ids.write(found.astype(kind).tobytes())
                    ids.write(end)
                    n_tokens += len(found) + 1
                offsets.write(starts.tobytes())
                n_docs += len(batch)
                n_named += int(batch["named"].sum())
            offsets.write(np.array([n_tokens], "<i8").tobytes())
        yield pd.DataFrame({"part": [part], "file": [file], "n_docs": [n_docs], "n_named": [n_named], "n_tokens": [n_tokens], "width": [kind.itemsize]})

    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = texts(docs).select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    order = [F.desc("named"), F.asc("doc_id"), F.xxhash64("text").asc()]  # the text parts many rows without an id
    files = checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, _PARTS))
    listed = files.orderBy("part").toPandas()  # one row per file
    listed["base"] = listed["n_tokens"].cumsum() - listed["n_tokens"]
    return spark.createDataFrame(listed, f"{_PARTS}, base bigint")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the file system allows, else read."""
    if store.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), kind)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read written documents back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``doc_id`` is null for documents written without one. ``start`` counts the ids of all documents before. ``n_tokens`` includes the end id.
    ``ids_crc32`` is the checksum of the ids as unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for f in batch.itertuples():
                path = f"{root}/{f.file}"
                ids = _mapped(store, f"{path}.ids", f"<u{f.width}")
                offsets, names = _mapped(store, f"{path}.offsets", "<i8"), _mapped(store, f"{path}.docs", "<i8")
                for i in range(0, f.n_docs, 10_000):
                    some = offsets[i : i + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(some, some[1:])]
                    ids_of = pd.arrays.IntegerArray(np.array(names[i : i + 10_000], "int64"), np.arange(i, i + len(sums)) >= f.n_named)
                    yield pd.DataFrame({"doc_id": ids_of, "start": f.base + some[:-1], "n_tokens": np.diff(some), "ids_crc32": sums})

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def new_folder(spark: SparkSession) -> str:
    """A fresh folder for token files below the session's shared folder, as a URI."""
    root = shared_dir(spark)
    return f"{root if ':' in root else 'file://' + root}/tokens-{uuid.uuid4().hex}"
