"""Writing and listing named files from executors.

Spark's writers choose their own file names, but a landing tree needs
exact names (``response.json`` ... ``metadata.json``).  These helpers write
each row's documents from inside the tasks with ``pyarrow.fs``, which works
on local disks, HDFS and object stores alike.  Every file is written under
a temporary name and renamed into place, so a retried task leaves complete
files only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session


def _filesystem(root: str):
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root.replace("file:", "", 1)


def _holds(filesystem, path: str, content: bytes) -> bool:
    """Whether the file at ``path`` has exactly this content."""
    if filesystem.get_file_info(path).size != len(content):
        return False
    with filesystem.open_input_stream(path) as file:
        return file.read() == content


def _write_one(filesystem, path: str, text: str) -> None:
    """Write a file, unless it already holds ``text``: then its time stays, and readers see no change."""
    content = text.encode("utf-8")
    if _holds(filesystem, path, content):
        return
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(content)
    filesystem.move(tmp, path)


def write_documents(df: DataFrame, root: str, dir_col: str, documents: list[tuple[str, str]]) -> DataFrame:
    """Write, per row, one file per (column, file name) into ``root/<dir_col>``.

    Each document column holds the file's text, null for no file; files are
    written in the order given (put the file that marks a directory complete
    last).  Returns the other columns of ``df``, lazily; run an action on
    them to write.
    """
    texts = {column for column, _ in documents}
    kept = [column for column in df.columns if column not in texts]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        for batch in batches:
            for i, folder in enumerate(batch.column(dir_col)):
                for column, name in documents:
                    text = batch.column(column)[i].as_py()
                    if text is not None:
                        _write_one(filesystem, f"{base.rstrip('/')}/{folder}/{name}", text)
            yield batch.select(kept)

    return df.mapInArrow(write, df.select(*kept).schema)


def write_files(df: DataFrame, root: str, path_col: str = "file_path", content_col: str = "content") -> int:
    """Write each row's text as the file ``root/<path_col>``; returns the file count."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        for batch in batches:
            for path, text in zip(batch[path_col], batch[content_col]):
                _write_one(filesystem, f"{base.rstrip('/')}/{path}", text or "")
            yield pd.DataFrame({"n": [len(batch)]})

    written = df.select(path_col, content_col).mapInPandas(write, "n long")
    return written.agg(F.sum("n")).first()[0] or 0


#: Bytes of files that a task hands on at once.
READ_BYTES = 8 << 20


def read_documents(files: DataFrame, root: str, names: Sequence[str], neighbours: int | None = None) -> DataFrame:
    """One row per folder ``dir`` of ``files`` (dir, name), with the text of each of its files.

    The text of ``response.json`` stands in the column ``response``, and so
    on for all ``names``; it is null where ``files`` does not list the file.
    One task reads all files of a folder, so only names are shuffled, and
    folders are dealt evenly over tasks, or in order of their paths over
    ``neighbours`` tasks.
    """
    columns = [name.rsplit(".", 1)[0] for name in names]
    schema = pa.schema([("dir", pa.string()), *[(column, pa.binary()) for column in columns]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                texts: dict[str, str | bytes] = {"dir": row["dir"]}
                for name, column in zip(names, columns):
                    if name in row["names"]:
                        path = f"{row['dir']}/{name}".lstrip("/")
                        with filesystem.open_input_stream(f"{base.rstrip('/')}/{path}") as file:
                            texts[column] = file.read()
                        held += len(texts[column])
                rows.append(texts)
                if held >= READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    if neighbours is None:
        dealt = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "dir")
    else:
        dealt = files.repartitionByRange(max(neighbours, 1), "dir")
    folders = dealt.groupBy("dir").agg(F.collect_set("name").alias("names"))
    found = folders.mapInArrow(read, ", ".join(["dir string", *[f"{column} binary" for column in columns]]))
    return found.select("dir", *[F.col(column).cast("string").alias(column) for column in columns])


def list_tree(spark: SparkSession, root: str, fan_depth: int = 4) -> DataFrame:
    """Every file below ``root`` with its size and age, hidden and empty files included.

    The driver lists only the first ``fan_depth`` directory levels; the
    folders found there are listed recursively by the executors, so the
    bulk of a large tree is never enumerated in one place.
    Columns: ``rel_path`` (relative to root), ``size_bytes``, ``modified_ns``
    (time of the last change in nanoseconds; null where the store has none).
    """
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(root)
    base = base.rstrip("/")
    info = filesystem.get_file_info(base)
    schema = "rel_path string, size_bytes long, modified_ns long"
    if info.type != pafs.FileType.Directory:
        return spark.createDataFrame([], schema)
    files: list[tuple[str, int, int | None]] = []
    frontier = [base]
    for _ in range(fan_depth):
        nxt = []
        for folder in frontier:
            for entry in filesystem.get_file_info(pafs.FileSelector(folder)):
                if entry.type == pafs.FileType.Directory:
                    nxt.append(entry.path)
                elif entry.type == pafs.FileType.File:
                    files.append((entry.path[len(base) + 1:], entry.size, entry.mtime_ns))
        frontier = nxt
        if not frontier:
            break
    top = spark.createDataFrame(files, schema)
    if not frontier:
        return top
    folders = spark.createDataFrame([(f,) for f in frontier], "folder string")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem2, _ = _filesystem(root)
        for batch in batches:
            out = []
            for folder in batch["folder"]:
                for entry in filesystem2.get_file_info(pafs.FileSelector(folder, recursive=True)):
                    if entry.type == pafs.FileType.File:
                        out.append((entry.path[len(base) + 1:], entry.size, entry.mtime_ns))
            yield pd.DataFrame(out, columns=["rel_path", "size_bytes", "modified_ns"])

    parallel = max(1, min(len(frontier), spark.sparkContext.defaultParallelism * 4))
    deep = folders.repartition(parallel).mapInPandas(walk, schema)
    return top.unionByName(deep)


def add_missing(rows: DataFrame, path: str, *partition: str) -> None:
    """Append the rows that the Parquet table at ``path`` does not hold; no column may be null."""
    spark = rows.sparkSession
    if session.exists(spark, path):
        session.ensure_checkpoint_dir(spark)
        rows = rows.join(spark.read.parquet(path), rows.columns, "left_anti").checkpoint()
        if rows.isEmpty():
            return
    rows.hint("rebalance", *partition).write.mode("append").partitionBy(*partition).parquet(path)
