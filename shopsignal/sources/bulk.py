"""Chunked bulk loading of search documents from every partition in parallel.

Each partition groups its documents into chunks and hands every chunk to a
transport as a bulk request body (NDJSON: an action line, then the
document). Transports report per-document success or failure, and the
per-partition counts are summed by Spark. Chunk identities are stable
(index, partition, chunk number) and so are document ids, so a retried task
re-sends the same chunks and the target ends in the same state.

Two transports are provided: :class:`HttpTransport` posts bodies to a
search cluster's ``_bulk`` endpoint and :class:`FolderTransport` writes them
to a local or mounted folder. Index replacement (drop, then create with a
mapping) happens once on the driver before the load. For an offline load on
any cluster file system, :func:`write_bulk_files` lets Spark write the bulk
bodies itself, many chunks to a file with an empty line after each, and
:func:`send_bulk_files` sends them later, chunk by chunk.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks receive this module's transports and chunking code by value, so
# executors need not have the package installed to run a load.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD_TYPES = {"date": {"type": "date", "format": "yyyy-MM-dd HH:mm:ss||yyyy-MM-dd"}}


def index_mapping(mapping: dict[str, str]) -> dict:
    """Index creation body with the given field types."""
    props = {name: _FIELD_TYPES.get(kind, {"type": kind}) for name, kind in mapping.items()}
    return {"mappings": {"properties": props}}


def bulk_body(rows: list[tuple[str, str, str]]) -> str:
    """NDJSON bulk body for (index, id, document) rows."""
    lines = []
    for index, doc_id, document in rows:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}, ensure_ascii=False))
        lines.append(document)
    return "\n".join(lines) + "\n"


class FolderTransport:
    """Writes each bulk chunk as a file under a folder; every document succeeds.

    Replacing an index starts a new generation folder and points ``CURRENT``
    at it, so earlier loads stay readable until a caller removes them.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.generation: dict[str, str] = {}

    def ping(self) -> bool:
        os.makedirs(self.root, exist_ok=True)
        return os.access(self.root, os.W_OK)

    def replace_index(self, index: str, mapping: dict) -> None:
        gen = uuid.uuid4().hex
        path = f"{self.root}/{index}/{gen}"
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/_mapping.json", "w", encoding="utf-8") as fh:
            json.dump(mapping, fh)
        with open(f"{self.root}/{index}/CURRENT", "w", encoding="utf-8") as fh:
            fh.write(gen)
        self.generation[index] = gen

    def send(self, index: str, chunk_id: str, body: str, count: int) -> tuple[int, int]:
        gen = self.generation[index]
        path = f"{self.root}/{index}/{gen}/{chunk_id}.ndjson"
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        with open(tmp, "w", encoding="utf-8") as fh:
            fh.write(body)
        os.replace(tmp, path)
        return count, 0


class HttpTransport:
    """Posts bulk bodies to ``<url>/_bulk`` and counts per-item errors."""

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 60.0):
        self.url = url.rstrip("/")
        self.headers = headers or {}
        self.timeout = timeout

    def _request(self, method: str, path: str, body: bytes | None = None, content_type: str = "application/json"):
        import urllib.request

        req = urllib.request.Request(self.url + path, data=body, method=method, headers={**self.headers, "Content-Type": content_type})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read() or b"{}")

    def ping(self) -> bool:
        try:
            self._request("GET", "/")
            return True
        except Exception:
            return False

    def replace_index(self, index: str, mapping: dict) -> None:
        import urllib.error

        try:
            self._request("DELETE", f"/{index}")
        except urllib.error.HTTPError as exc:
            if exc.code != 404:
                raise
        self._request("PUT", f"/{index}", json.dumps(mapping).encode())

    def send(self, index: str, chunk_id: str, body: str, count: int) -> tuple[int, int]:
        reply = self._request("POST", "/_bulk", body.encode("utf-8"), "application/x-ndjson")
        items = reply.get("items", [])
        failed = sum(1 for it in items if next(iter(it.values()), {}).get("error"))
        return len(items) - failed, failed


def bulk_load(docs: DataFrame, transport, index: str, mapping: dict[str, str], chunk_size: int) -> dict:
    """Replace ``index`` and send ``docs`` (index_name, doc_id, document) in chunks.

    Returns documents, chunks, success and failure counts. When the target
    does not answer, nothing is sent and ``skipped`` is true.
    """
    if not transport.ping():
        return {"index_name": index, "chunk_size": chunk_size, "documents": 0, "chunks": 0, "success": 0, "failed": 0, "skipped": True}
    transport.replace_index(index, index_mapping(mapping))

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        pending: list[tuple[str, str, str]] = []
        chunk_no = ok = bad = chunks = docs_n = 0

        def flush():
            nonlocal chunk_no, ok, bad, chunks, pending
            if not pending:
                return
            s, f = transport.send(index, f"p{part:05d}-c{chunk_no:06d}", bulk_body(pending), len(pending))
            ok, bad, chunks = ok + s, bad + f, chunks + 1
            chunk_no += 1
            pending = []

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                pending.append((row.index_name, row.doc_id, row.document))
                docs_n += 1
                if len(pending) >= chunk_size:
                    flush()
        flush()
        yield pd.DataFrame({"documents": [docs_n], "chunks": [chunks], "success": [ok], "failed": [bad]})

    counts = (
        docs.select("index_name", "doc_id", "document")
        .mapInPandas(send_partition, "documents long, chunks long, success long, failed long")
        .agg(*[F.sum(c).alias(c) for c in ("documents", "chunks", "success", "failed")])
        .first()
    )
    return {
        "index_name": index,
        "chunk_size": chunk_size,
        "documents": int(counts["documents"] or 0),
        "chunks": int(counts["chunks"] or 0),
        "success": int(counts["success"] or 0),
        "failed": int(counts["failed"] or 0),
        "skipped": False,
    }


#: Documents of one bulk request file, about; files hold whole chunks.
FILE_DOCUMENTS = 200_000

#: Chunks end with an empty line, which no document holds.
CHUNK_END = "\n\n"


def write_bulk_files(docs: DataFrame, path: str, index: str, mapping: dict[str, str], chunk_size: int) -> dict:
    """Write ``docs`` as bulk request files under ``path`` (replacing earlier output).

    Each record is an action line and its document. Every ``chunk_size``
    documents an empty line ends a chunk; only the last chunk of a task is
    shorter. A file takes whole chunks up to about FILE_DOCUMENTS documents,
    so the number of files follows the size of the index. Spark's own writer
    does the work, so the target can be any file system the cluster uses, and a
    retried task rewrites its own files only. The index mapping is written
    beside the files.
    """
    chunk = int(chunk_size)
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    )
    number = F.monotonically_increasing_id() % (1 << 33)  # place of the row within its task
    ending = F.when(number % chunk == chunk - 1, F.lit("\n")).otherwise(F.lit(""))
    lines = docs.where(F.col("index_name") == index).select(F.concat(action, F.lit("\n"), F.col("document"), ending).alias("value"))
    per_file = max(1, FILE_DOCUMENTS // chunk) * chunk
    lines.write.mode("overwrite").option("maxRecordsPerFile", per_file).text(f"{path}/{index}/bulk")
    spark = docs.sparkSession
    spark.createDataFrame([(json.dumps(index_mapping(mapping)),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/{index}/mapping")
    counts = bulk_chunks(spark, path, index).agg(F.sum("documents"), F.count("*")).first()
    wanted, written = docs.count(), int(counts[0] or 0)
    return {
        "index_name": index,
        "chunk_size": chunk_size,
        "documents": wanted,
        "chunks": int(counts[1]),
        "success": written,
        "failed": wanted - written,
        "skipped": False,
    }


def bulk_chunks(spark, path: str, index: str) -> DataFrame:
    """``body`` (a bulk request) and ``documents`` of every chunk that was written for an index."""
    body = F.rtrim(F.col("value"), F.lit("\n"))
    chunks = spark.read.option("lineSep", CHUNK_END).text(f"{path}/{index}/bulk").where("value <> ''")
    return chunks.select(F.concat(body, F.lit("\n")).alias("body"), (F.size(F.split(body, "\n")) / 2).cast("long").alias("documents"))


def send_bulk_files(spark, path: str, transport, index: str, mapping: dict[str, str]) -> dict:
    """Replace ``index`` and send it every chunk of :func:`write_bulk_files` as one request; returns the counts."""
    counts = {"index_name": index, "documents": 0, "chunks": 0, "success": 0, "failed": 0, "skipped": not transport.ping()}
    if counts["skipped"]:
        return counts
    transport.replace_index(index, index_mapping(mapping))

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        for chunks in batches:
            for body, documents in chunks.itertuples(index=False):
                success, failed = transport.send(index, f"p{part:05d}-c{number:06d}", body, documents)
                number += 1
                yield pd.DataFrame({"documents": [documents], "success": [success], "failed": [failed]})

    sent = bulk_chunks(spark, path, index).mapInPandas(send_partition, "documents long, success long, failed long")
    names = ("documents", "success", "failed")
    totals = sent.agg(*[F.sum(name).alias(name) for name in names], F.count("*").alias("chunks")).first()
    return counts | {name: int(totals[name] or 0) for name in (*names, "chunks")}
