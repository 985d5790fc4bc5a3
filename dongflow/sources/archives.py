"""ZIP archives of headed CSV members read as one table.

Spark lists the archives, tasks read their directories, and every member whose name ends in
``.csv`` is then streamed by a task of its own: unpacked and parsed block by block, with columns
matched by header name. Neither an archive nor a member is ever held in memory whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dongflow.sources.storage import file_names, open_on_executor

#: Bytes of a member parsed at once; no line may be longer.
BLOCK = 8 << 20

#: Size of an archive without members.
_EMPTY = 22


def list_members(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """``path`` and ``member`` of every CSV file in the archives under ``folder``."""

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zipfile

        for batch in batches:
            for path in batch.column("path").to_pylist():
                names = []
                with open_on_executor(path) as file:
                    if file.size() > _EMPTY:
                        names = [n for n in zipfile.ZipFile(file).namelist() if n.lower().endswith(".csv")]
                yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(names), pa.string()), "member": pa.array(names, pa.string())})

    return file_names(spark, folder, glob).mapInArrow(members, "path string, member string")


def read_member(file, columns: Sequence[str], where: str) -> Iterator[pa.RecordBatch]:
    """The wanted columns of an unpacked CSV stream as text; empty fields are NULL.

    ``file`` gives a new stream of the member each time it is called.
    """
    import pyarrow.csv as pacsv

    blocks = pacsv.ReadOptions(block_size=BLOCK)
    parsing = pacsv.ParseOptions(newlines_in_values=True)
    with file() as stream:
        names = pacsv.open_csv(stream, blocks, parsing).schema.names
    missing = [c for c in columns if c not in names]
    doubled = sorted({c for c in columns if names.count(c) > 1})
    if missing or doubled:
        raise ValueError(f"{where}: header missing {missing}, doubled {doubled}")
    converting = pacsv.ConvertOptions(
        column_types={n: pa.string() for n in names}, include_columns=list(columns), strings_can_be_null=True, null_values=[""], quoted_strings_can_be_null=False
    )
    with file() as stream:
        yield from pacsv.open_csv(stream, blocks, parsing, converting)


def read_zipped_csv(spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.zip") -> DataFrame:
    """All data lines of the ``.csv`` members of the archives under ``folder``.

    Every column is text; empty fields are NULL. A member whose header lacks a
    needed column, or names one twice, fails the job.
    """
    cols = list(columns)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zipfile

        for batch in batches:
            for path, member in zip(batch.column("path").to_pylist(), batch.column("member").to_pylist()):
                with open_on_executor(path) as file, zipfile.ZipFile(file) as archive:
                    yield from read_member(lambda: archive.open(member), cols, f"{path}!{member}")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = list_members(spark, folder, glob).repartition(tasks, "path", "member")
    return spread.mapInArrow(rows, ", ".join(f"`{c}` string" for c in cols))
