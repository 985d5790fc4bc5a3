"""CSV files whose character encoding differs from file to file.

Each file is classified on the executors, piece by piece: the first of UTF-8
with a BOM, UTF-8, CP949 and EUC-KR that decodes all of its bytes. Only the per-file
verdicts (one short row per file) reach the driver, which then scans each
encoding's files with Spark's CSV reader in that charset. A file no encoding
decodes fails the job.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dongflow.sources.csv_feeds import read_headed_csv
from dongflow.sources.storage import file_names, open_on_executor

# Encodings tried per file, in order (Python codec names).
ENCODINGS = ("utf-8-sig", "utf-8", "cp949", "euc_kr")

# Java charset used by the CSV reader for each detected encoding. MS949 is the
# Java name of the CP949 superset (the plain cp949 alias loses some syllables).
JAVA_CHARSETS = {"utf-8-sig": "UTF-8", "utf-8": "UTF-8", "cp949": "MS949", "euc_kr": "EUC-KR"}


def first_fitting(pieces: Iterable[bytes]) -> str | None:
    """The first of :data:`ENCODINGS` that decodes all pieces of a file, None if none does."""
    decoders = {encoding: codecs.getincrementaldecoder(encoding)() for encoding in ENCODINGS}

    def feed(piece: bytes, final: bool = False) -> None:
        for encoding, decoder in list(decoders.items()):
            try:
                decoder.decode(piece, final)
            except UnicodeDecodeError:
                del decoders[encoding]

    start = b""
    for piece in pieces:
        start = (start + piece[:3])[:3]
        feed(piece)
        if not decoders:
            return None
    feed(b"", final=True)
    if start != codecs.BOM_UTF8:
        decoders.pop("utf-8-sig", None)
    return next(iter(decoders), None)


def detect_encodings(spark: SparkSession, folder: str, glob: str = "*.csv", piece: int = 4 << 20) -> DataFrame:
    """One row per file: path and the first encoding that decodes it (NULL if none).

    Tasks hold ``piece`` bytes of a file at a time.
    """

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_on_executor(path) as file:
                    found = first_fitting(iter(lambda: file.read(piece), b""))
                yield pa.RecordBatch.from_pydict({"path": [path], "encoding": pa.array([found], pa.string())})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return file_names(spark, folder, glob).repartition(tasks, "path").mapInArrow(classify, "path string, encoding string")


def read_mixed_encoding_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.csv"
) -> DataFrame:
    """Union of the headed CSV files under ``folder``, each decoded in its own encoding.

    Needs ``spark.sql.legacy.javaCharsets=true`` for the Korean charsets; it
    is set on the session when such a file is present.
    """
    verdicts = detect_encodings(spark, folder, glob).collect()
    bad = [r.path for r in verdicts if r.encoding is None]
    if bad:
        raise ValueError(f"no supported encoding decodes: {', '.join(bad)}")
    groups: dict[str, list[str]] = {}
    for r in verdicts:
        groups.setdefault(JAVA_CHARSETS[r.encoding], []).append(r.path)
    if set(groups) - {"UTF-8"}:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    parts = [
        read_headed_csv(spark, folder, columns, encoding=charset, files=paths)
        for charset, paths in sorted(groups.items())
    ]
    return reduce(DataFrame.unionByName, parts)
