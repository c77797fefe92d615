"""Search documents, bulk loading and CSV round trips."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.plans import export, features
from shopsignal.sources import bulk, csv_io, documents


def test_customer_documents_omit_nulls_and_format_dates(spark, odd_dir):
    docs = export.export_customer_documents(spark, odd_dir)
    feats = {r["customer_id"]: r for r in features.features_for(spark, odd_dir).collect()}
    rows = docs.collect()
    assert len(rows) == len(feats) and {r["index_name"] for r in rows} == {"customers"}
    for r in rows:
        doc = json.loads(r["document"])
        src = feats[r["doc_id"]]
        assert set(doc) == {k for k, v in src.asDict().items() if v is not None}
        assert doc["signup_date"] == src["signup_date"].isoformat()
        if src["last_purchase_date"] is not None:
            assert doc["last_purchase_date"] == src["last_purchase_date"].strftime("%Y-%m-%d %H:%M:%S")
        assert isinstance(doc["purchase_frequency"], int) and doc["first_name"] == src["first_name"]


def test_transaction_documents_one_per_sampled_id(spark, small_dir):
    docs = export.transaction_documents(spark, small_dir, n=500).collect()
    ids = [r["doc_id"] for r in docs]
    assert len(ids) == len(set(ids)) and len(ids) <= 500
    raw = spark.read.parquet(f"{small_dir}/purchases.parquet")
    originals = {}
    for r in raw.collect():
        d = json.loads(documents.to_documents(spark.createDataFrame([r], raw.schema), "t", "transaction_id", documents.TRANSACTION_MAPPING).first()["document"])
        originals.setdefault(r["transaction_id"], []).append(d)
        if len(originals) > 50:
            break
    for r in docs:
        if r["doc_id"] in originals:
            assert json.loads(r["document"]) in originals[r["doc_id"]]


def test_all_rows_drawn_when_sample_exceeds_table(spark, small_dir):
    docs = export.transaction_documents(spark, small_dir, n=10**6)
    ids = spark.read.parquet(f"{small_dir}/purchases.parquet").select("transaction_id").distinct()
    assert docs.select(F.col("doc_id").alias("transaction_id")).exceptAll(ids).count() == 0
    assert docs.count() == ids.count()


def test_bulk_load_chunks_and_counts(spark, small_dir, tmp_path):
    target = bulk.FolderTransport(str(tmp_path / "index"))
    docs = export.customer_documents(spark, small_dir).repartition(3)
    n = docs.count()
    result = bulk.bulk_load(docs, target, "customers", documents.CUSTOMER_MAPPING, 40)
    assert result["documents"] == n and result["success"] == n and result["failed"] == 0
    folder = tmp_path / "index" / "customers" / (tmp_path / "index" / "customers" / "CURRENT").read_text()
    files = [f for f in os.listdir(folder) if f.endswith(".ndjson")]
    assert len(files) == result["chunks"]
    lines = []
    for f in files:
        body = (folder / f).read_text().splitlines()
        assert len(body) <= 80 and len(body) % 2 == 0
        lines += body
    ids = [json.loads(a)["index"]["_id"] for a in lines[0::2]]
    assert len(ids) == n == len(set(ids))


class _Unreachable:
    def ping(self):
        return False


def test_bulk_load_skips_unreachable_target(spark, small_dir):
    result = bulk.bulk_load(export.customer_documents(spark, small_dir), _Unreachable(), "customers", {}, 500)
    assert result["skipped"] and result["documents"] == 0


def test_csv_round_trip_is_lossless(spark, odd_dir, tmp_path):
    rows = {r["table_name"]: r for r in export.csv_ingest_roundtrip(spark, odd_dir, str(tmp_path / "csv")).collect()}
    assert set(rows) == set(schemas.TABLES)
    for r in rows.values():
        assert r["rows_read"] == r["rows_matched"] == r["rows_written"] and r["rows_rejected"] == 0


def test_csv_keeps_odd_text(spark, tmp_path):
    # Made-up text with the characters CSV writers usually mangle.
    values = [(" lead", "trail ", 'say "hi"', "a,b", "", None, "Ærø ŁÓDŹ 東京", "back\\slash")]
    schema = "a string, b string, c string, d string, e string, f string, g string, h string"
    df = spark.createDataFrame(values, schema)
    csv_io.write_csv(df, str(tmp_path / "t"))
    back = csv_io.read_csv_dir(spark, str(tmp_path / "t"), df.schema)
    assert back.collect() == df.collect()


def test_reading_a_folder_without_csv_fails_clearly(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    try:
        csv_io.read_csv_dir(spark, str(tmp_path / "empty"), schemas.SHOPPERS)
    except csv_io.NoCsvFilesError:
        return
    raise AssertionError("expected NoCsvFilesError")


def test_malformed_rows_are_counted(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # Made-up rows: the second has a quantity that is not a number.
    (folder / "part.csv").write_text("product_id,product_category,product_name,base_price\nPROD-0001,Books,Atlas,12\nPROD-0002,Books,Map,twelve\n")
    df = csv_io.read_csv_dir(spark, str(folder), schemas.PRODUCT_CATALOG, mode="PERMISSIVE")
    good, bad = csv_io.split_rejected(df.cache())
    assert good.count() == 1 and bad.count() == 1


def test_feature_csv_export_reads_back_equal(spark, odd_dir, tmp_path):
    back = export.feature_csv_export(spark, odd_dir, str(tmp_path / "f"))
    assert back.schema == schemas.CUSTOMER_FEATURES or [f.name for f in back.schema] == schemas.CUSTOMER_FEATURES.fieldNames()
    original = features.features_for(spark, odd_dir)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    one = export.feature_csv_export(spark, odd_dir, str(tmp_path / "g"), single_file=True)
    assert len([f for f in os.listdir(tmp_path / "g") if f.endswith(".csv")]) == 1 and one.count() == original.count()


def test_only_groups_that_differ_are_compared_row_by_row(spark, capsys):
    schema = "a string, b string"
    rows = [(None, "x"), ("x", None), ("", "x"), ("y", "y"), ("y", "y"), ("z", None)]
    original = spark.createDataFrame(rows, schema)
    back = original.withColumn("_corrupt_record", F.lit(None).cast("string"))
    same = export.roundtrip_counts(original, back, "same")
    assert same.first()[1:] == (6, 6, 0, 6)
    same.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    other = spark.createDataFrame([("x", None)] * 2 + [("", "x"), ("y", "y"), ("z", None), ("z", None)], schema)
    other = other.withColumn("_corrupt_record", F.lit(None).cast("string"))
    assert export.roundtrip_counts(original, other, "other").first()[1:] == (6, 6, 0, 4)


def test_roundtrip_counts_rejected_and_unmatched_rows(spark, tmp_path):
    # Made-up catalog rows; the CSV read back has one malformed row and one changed name.
    original = spark.createDataFrame([("PROD-0001", "Books", "Atlas", 12), ("PROD-0002", "Books", "Map", 7)], schemas.PRODUCT_CATALOG)
    folder = tmp_path / "cat"
    folder.mkdir()
    (folder / "part.csv").write_text(
        "product_id,product_category,product_name,base_price\nPROD-0001,Books,Atlas,12\nPROD-0002,Books,Maps,7\nPROD-0003,Books,Globe,lots\n"
    )
    back = csv_io.read_csv_dir(spark, str(folder), schemas.PRODUCT_CATALOG, mode="PERMISSIVE")
    row = export.roundtrip_counts(original, back, "product_catalog").first()
    assert (row["rows_written"], row["rows_read"], row["rows_rejected"], row["rows_matched"]) == (2, 2, 1, 1)


class _Reply:
    def __init__(self, body: bytes):
        self.body = body

    def read(self):
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_replaces_index_and_counts_item_errors(monkeypatch):
    import urllib.error
    import urllib.request

    calls = []

    def fake_urlopen(req, timeout=None):
        calls.append((req.get_method(), req.full_url, req.data))
        if req.get_method() == "DELETE":
            raise urllib.error.HTTPError(req.full_url, 404, "missing", {}, None)
        if req.full_url.endswith("/_bulk"):
            # Made-up bulk reply: the second document was rejected.
            items = [{"index": {"_id": "a", "status": 201}}, {"index": {"_id": "b", "status": 400, "error": {"type": "mapper_parsing_exception"}}}]
            return _Reply(json.dumps({"errors": True, "items": items}).encode())
        return _Reply(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = bulk.HttpTransport("http://search.invalid:9200")
    assert transport.ping()
    transport.replace_index("customers", bulk.index_mapping({"signup_date": "date", "total_spent": "double"}))
    body = bulk.bulk_body([("customers", "a", '{"x":1}'), ("customers", "b", '{"x":"bad"}')])
    assert transport.send("customers", "p0-c0", body, 2) == (1, 1)
    methods = [m for m, _, _ in calls]
    assert methods == ["GET", "DELETE", "PUT", "POST"]
    mapping = json.loads(calls[2][2])
    assert mapping["mappings"]["properties"]["total_spent"] == {"type": "double"}


def test_bulk_files_hold_one_chunk_each(spark, small_dir, tmp_path):
    result = export.search_index_bulk_load(spark, small_dir, output=str(tmp_path / "bulk"))
    rows = {r["index_name"]: r for r in result.collect()}
    customers = spark.read.parquet(f"{small_dir}/shoppers.parquet").count()
    assert rows["customers"]["documents"] == customers and rows["customers"]["failed"] == 0
    folder = tmp_path / "bulk" / "customers" / "bulk"
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == rows["customers"]["chunks"]
    ids = []
    for f in files:
        lines = (folder / f).read_text().splitlines()
        assert 0 < len(lines) <= 2 * 500 and len(lines) % 2 == 0
        ids += [json.loads(a)["index"]["_id"] for a in lines[0::2]]
        for doc in lines[1::2]:
            json.loads(doc)
    assert len(ids) == len(set(ids)) == customers
    mapping = json.loads((tmp_path / "bulk" / "customers" / "mapping").glob("part-*").__next__().read_text())
    assert mapping["mappings"]["properties"]["purchase_frequency"] == {"type": "integer"}
    assert rows["transactions"]["documents"] == export.transaction_documents(spark, small_dir).count()


class _Recorder:
    """Stands in for a search cluster: records calls on the machine that runs the test."""

    def __init__(self, root, answers=True):
        self.root, self.answers = str(root), answers

    def _note(self, line):
        with open(f"{self.root}/calls", "a", encoding="utf-8") as calls:
            calls.write(line + "\n")

    def ping(self):
        return self.answers

    def replace_index(self, index, mapping):
        self._note(f"replace {index} {len(mapping['mappings']['properties'])}")

    def send(self, index, chunk_id, body, count):
        self._note(f"send {index} {count}")
        return count - 1, 1


def test_exports_replace_and_fill_their_index(spark, small_dir, tmp_path, caplog):
    caplog.set_level("INFO", logger="shopsignal.plans.export")
    for job, index, chunk in (
        (export.export_customer_documents, "customers", 500),
        (export.export_transaction_documents, "transactions", 1000),
    ):
        folder = tmp_path / index
        folder.mkdir()
        docs = job(spark, small_dir, transport=_Recorder(folder))
        first, *sent = (folder / "calls").read_text().splitlines()
        sizes = [int(line.split()[-1]) for line in sent]
        assert first.startswith(f"replace {index} ") and sum(sizes) == docs.count() > 0 and max(sizes) <= chunk
        assert f"{index}: {sum(sizes) - len(sizes)} documents indexed, {len(sizes)} failed" in caplog.text
    skipped = export.export_customer_documents(spark, small_dir, transport=_Recorder(tmp_path, answers=False))
    assert skipped.count() > 0 and not (tmp_path / "calls").exists()


def test_bulk_files_hold_many_chunks_and_are_sent_one_by_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bulk, "FILE_DOCUMENTS", 3_000)
    rows = spark.range(0, 10_250, 1, 2).selectExpr("'customers' as index_name", "cast(id as string) as doc_id", "concat('{\"index\": ', id, ', \"text\": \"a\\\\n\"}') as document")
    report = bulk.write_bulk_files(rows, str(tmp_path / "files"), "customers", {"index": "integer"}, 500)
    assert (report["documents"], report["success"], report["chunks"]) == (10_250, 10_250, 22)  # two tasks of 5,125 documents
    assert len(list((tmp_path / "files" / "customers" / "bulk").glob("part-*"))) == 4

    target = bulk.FolderTransport(str(tmp_path / "index"))
    sent = bulk.send_bulk_files(spark, str(tmp_path / "files"), target, "customers", {"index": "integer"})
    assert (sent["documents"], sent["success"], sent["failed"], sent["chunks"]) == (10_250, 10_250, 0, 22)
    bodies = [file.read_text().splitlines() for file in (tmp_path / "index" / "customers").glob("*/*.ndjson")]
    assert sorted(len(lines) // 2 for lines in bodies) == [125, 125] + [500] * 20
    ids = [json.loads(line)["index"]["_id"] for lines in bodies for line in lines[::2]]
    assert len(ids) == len(set(ids)) == 10_250
    assert all(json.loads(document)["index"] == int(json.loads(action)["index"]["_id"]) for lines in bodies for action, document in zip(lines[::2], lines[1::2], strict=True))
