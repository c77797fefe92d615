"""The search index is replaced as a whole or not at all."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.sources import index_sink


def load(spark, version: int, count: int):
    return spark.range(count).repartition(4).select(F.col("id").cast("string").alias("doc_id"), F.format_string(f'{{"version": {version}}}').alias("document"))


def seen(spark, path: str) -> list[tuple]:
    rows = index_sink.index_fields(index_sink.read_index(spark, path), "version int").collect()
    return sorted((row["doc_id"], row["version"]) for row in rows)


def test_failed_load_leaves_the_old_index(spark, tmp_path):
    path = str(tmp_path / "index")
    assert seen(spark, path) == []
    index_sink.replace_index(load(spark, 1, 50), path)
    first = seen(spark, path)
    assert len(first) == 50 and {version for _, version in first} == {1}

    # one document stops its task for good; the other tasks have written theirs by then
    broken = load(spark, 2, 60).withColumn("document", F.when(F.col("doc_id") == "59", F.raise_error(F.lit("no such document"))).otherwise(F.col("document")))
    with pytest.raises(Exception, match="no such document"):
        index_sink.replace_index(broken, path)
    assert seen(spark, path) == first
    assert len([folder for folder in (tmp_path / "index").iterdir() if folder.is_dir()]) == 1

    index_sink.replace_index(load(spark, 3, 40), path)
    assert len(seen(spark, path)) == 40 and {version for _, version in seen(spark, path)} == {3}
    index_sink.replace_index(load(spark, 4, 0), path)
    assert seen(spark, path) == []


class LateFiles:
    """A file system on which a task adds one more file while its folder is being removed."""

    def __init__(self, system, late: int):
        self.system, self.late = system, late

    def __getattr__(self, name: str):
        return getattr(self.system, name)

    def delete_dir(self, path: str) -> None:
        if self.late:
            self.late -= 1
            self.system.open_output_stream(f"{path}/late-{self.late}.parquet").close()
            raise OSError("Directory not empty")
        self.system.delete_dir(path)


def test_failed_load_is_removed_while_its_tasks_still_write(tmp_path, monkeypatch):
    path = tmp_path / "index"
    writer = index_sink.SearchIndexSource({"path": str(path)}).writer(StructType(), overwrite=True)
    batch = pa.RecordBatch.from_pydict({"doc_id": ["1"], "document": ["{}"]})
    writer.write(iter([batch]))
    system, root = index_sink.open_folder(str(path))
    slow = LateFiles(system, late=2)
    with monkeypatch.context() as patched:
        patched.setattr(index_sink, "open_folder", lambda _: (slow, root))
        writer.abort([])
    with pytest.raises(OSError):
        writer.write(iter([batch]))
    assert list(path.iterdir()) == []


def test_index_cannot_be_appended_to(spark, tmp_path):
    spark.dataSource.register(index_sink.SearchIndexSource)
    with pytest.raises(Exception, match="overwrite"):
        load(spark, 1, 5).write.format("search_index").mode("append").save(str(tmp_path / "index"))
