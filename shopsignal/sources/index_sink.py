"""A Spark data source that replaces a search index in one step.

Every load writes its documents in parallel into files of its own. Readers follow a single pointer file, which
names the files of the last load that was committed. It changes only after all tasks have succeeded, so a
reader sees either the old index or the new one. Files of a failed load are removed, and files of task
attempts that Spark gave up or repeated are never named.

The folder must be storage that the driver and all executors share: a mounted folder, or an address that
``pyarrow.fs`` can open (such as ``hdfs://`` or ``s3://``).
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# Tasks receive this module by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Name of the pointer file.
CURRENT = "CURRENT.json"

#: Longest time that the tasks of a failed load may take to stop.
STOPPING_SECONDS = 60


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or an address."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a task tells the driver about its file."""

    name: str | None
    documents: int


class SearchIndexWriter(DataSourceArrowWriter):
    """Writes ``doc_id`` and ``document`` as Parquet files and publishes them together."""

    def __init__(self, path: str):
        self.path = path
        self.load = f"load-{uuid.uuid4().hex}"

    def open_load(self) -> SearchIndexWriter:
        """Make the folder into which all tasks of this load write."""
        system, root = open_folder(self.path)
        system.create_dir(f"{root}/{self.load}")
        return self

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        import pyarrow.parquet as pq

        system, root = open_folder(self.path)
        name, documents, writer = f"{self.load}/{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                if writer is None:
                    writer = pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=system)
                writer.write_batch(batch)
                documents += batch.num_rows
        finally:
            if writer is not None:
                writer.close()
        return WrittenFile(name if writer else None, documents)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        """Point readers to the files of this load: the pointer is written beside the old one and renamed over it."""
        system, root = open_folder(self.path)
        written = [message for message in messages if message is not None and message.name]
        pointer = {"files": sorted(message.name for message in written), "documents": sum(message.documents for message in written)}
        system.create_dir(root)
        with system.open_output_stream(f"{root}/{self.load}.json") as file:
            file.write(json.dumps(pointer).encode())
        system.move(f"{root}/{self.load}.json", f"{root}/{CURRENT}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Remove what this load has written; the pointer still names the load before it.

        Tasks that Spark is still stopping may add files while the folder is being removed, so that is
        repeated until it is gone. They cannot bring the folder back, as only :meth:`open_load` makes it.
        """
        from pyarrow import fs

        system, root = open_folder(self.path)
        deadline = time.monotonic() + STOPPING_SECONDS
        while system.get_file_info(f"{root}/{self.load}").type == fs.FileType.Directory:
            try:
                system.delete_dir(f"{root}/{self.load}")
            except OSError:
                if time.monotonic() > deadline:
                    raise
                time.sleep(0.1)


class SearchIndexSource(DataSource):
    """``df.write.format("search_index").mode("overwrite").save(folder)`` for columns ``doc_id`` and ``document``."""

    @classmethod
    def name(cls) -> str:
        return "search_index"

    def writer(self, schema: StructType, overwrite: bool) -> SearchIndexWriter:
        if not overwrite:
            raise ValueError("a search index is always replaced: use mode('overwrite')")
        return SearchIndexWriter(self.options["path"]).open_load()


def replace_index(docs: DataFrame, path: str) -> None:
    """Replace the index in ``path`` by ``docs``; if any task fails for good, the old index stays and the error is raised."""
    docs.sparkSession.dataSource.register(SearchIndexSource)
    docs.select("doc_id", "document").write.format("search_index").mode("overwrite").save(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``document`` of the index as it was last published; empty if it never was."""
    from pyarrow import fs

    system, root = open_folder(path)
    schema = "doc_id string, document string"
    if system.get_file_info(f"{root}/{CURRENT}").type != fs.FileType.File:
        return spark.createDataFrame([], schema)
    with system.open_input_stream(f"{root}/{CURRENT}") as file:
        files = json.loads(file.read())["files"]
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{name}" for name in files]) if files else spark.createDataFrame([], schema)


def index_fields(documents: DataFrame, schema: str) -> DataFrame:
    """``doc_id`` and the fields of ``schema`` as they stand in each document."""
    return documents.select("doc_id", F.from_json("document", schema).alias("fields")).select("doc_id", "fields.*")
