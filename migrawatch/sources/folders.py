"""Real folders of files: read them into a table and write a table out as files.

Spark's own file sources skip empty files and names that start with ``.`` or
``_``, and write files under names of their own. Cloned repositories and
artifact folders need all files under their exact names, so tasks read and write
them through Arrow's file systems, which know local and shared folders, HDFS and
the usual object stores. Folders are absolute paths or URIs that every executor
can reach.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.session import store_step

READ_TOGETHER = 8 << 20
TASK_BYTES = 64 << 20
LISTED_TOGETHER = 200


def _children(store: fs.FileSystem, path: str, recursive: bool) -> list[fs.FileInfo]:
    return store.get_file_info(fs.FileSelector(path, recursive=recursive))


def list_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``source, owner_id, path, file, n_bytes`` of every file, at any depth.

    ``folders`` maps a source to a folder that holds one folder per owner, named
    by its number; anything else in it is left alone. ``path`` is relative to the
    owner's folder, ``file`` is its full path in the store.
    """

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, root = fs.FileSystem.from_uri(row["folder"])
                found = [
                    (row["source"], row["folder"], int(x.base_name), x.path)
                    for x in _children(store, root, recursive=False)
                    if x.type == fs.FileType.Directory and re.fullmatch("-?[0-9]+", x.base_name)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*found)], ["source", "folder", "owner_id", "top"]
                    )

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(row["folder"])
                found = [x for x in _children(store, row["top"], recursive=True) if x.type == fs.FileType.File]
                size = len(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["source"]] * size, pa.string()),
                        pa.array([row["folder"]] * size, pa.string()),
                        pa.array([row["owner_id"]] * size, pa.int64()),
                        pa.array([x.path[len(row["top"]) + 1 :] for x in found], pa.string()),
                        pa.array([x.path for x in found], pa.string()),
                        pa.array([x.size for x in found], pa.int64()),
                    ],
                    ["source", "folder", "owner_id", "path", "file", "n_bytes"],
                )

    roots = spark.createDataFrame(list(folders.items()), "source string, folder string")
    tops = store_step(roots.mapInArrow(owners, "source string, folder string, owner_id long, top string"))
    spread = tops.repartition(tops.count() // LISTED_TOGETHER + 1, "top")
    return spread.mapInArrow(
        contents, "source string, folder string, owner_id long, path string, file string, n_bytes long"
    )


def read_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``source, owner_id, path, n_bytes, content`` of every file of ``list_files``.

    ``content`` is the text exactly as stored, or null when the bytes are not valid
    UTF-8. Files are dealt to tasks one by one, so an owner with a large share of
    them does not end up in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["source", "owner_id", "path", "n_bytes", "content"]
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(row["folder"])
                with store.open_input_stream(row["file"]) as stream:
                    data = stream.read()
                try:
                    text = data.decode()
                except UnicodeDecodeError:
                    text = None
                rows.append((row["source"], row["owner_id"], row["path"], len(data), text))
                size += len(data)
                if size >= READ_TOGETHER:
                    yield _batch(rows, names)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, names)

    listed = store_step(list_files(spark, folders))
    size = listed.agg(F.sum("n_bytes")).first()[0] or 0
    tasks = size // TASK_BYTES + spark.sparkContext.defaultParallelism
    return listed.repartition(tasks, "file").mapInArrow(
        run, "source string, owner_id long, path string, n_bytes long, content string"
    )


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` (text or bytes) to its ``path`` under ``folder``.

    An existing file is replaced. A file appears under its name only once it is
    complete, so a task that runs twice or stops halfway leaves no broken file.
    Null content gives an empty file. Returns the number of files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        made, count = set(), 0
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                target = f"{root}/{path}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                part = f"{parent}/.writing-{uuid.uuid4().hex}"
                try:
                    with store.open_output_stream(part) as stream:
                        stream.write(content or b"")
                    store.move(part, target)
                except BaseException:
                    if store.get_file_info(part).type == fs.FileType.File:
                        store.delete_file(part)
                    raise
                count += 1
        yield pa.RecordBatch.from_arrays([pa.array([count])], ["files"])

    written = files.select("path", F.col("content").cast("binary")).mapInArrow(run, "files long")
    return written.agg(F.sum("files")).first()[0] or 0
