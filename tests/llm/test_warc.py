import base64
import hashlib
import random

from pyspark.sql import functions as F

from regimewatch.llm import warc
from regimewatch.llm.warc import archived_pages, read_records, write_archives
from tests.llm.rows import by_id, table

PAGES = [(3, "http://a/é?x=1 2%20", "<p>é</p>"), (1, "http://b/", "<p>é</p>"), (2, None, None), (4, "http://c/\r\n", ""),
         (5, "u", "x" * 300_000), (6, "u", "a\r\n\r\nb"), (None, "n", "<p>é</p>"), (7, "u", "<p>é</p>")]


def expected(rows, least=0):
    out, firsts = {}, {}
    for i, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (html or "").encode()
        first = firsts.setdefault(data, i) if len(data) >= least else i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[i] = (len(data), digest, "response" if first == i else "revisit", None if first == i else first)
    return out


def found(df):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


def test_round_trip(spark, scratch):
    index = write_archives(table(spark, PAGES, "page_id long, url string, html string"), f"{scratch}/w")
    got = by_id(read_records(index, f"{scratch}/w"), "page_id")
    for i, url, html in PAGES:
        assert got[i].url == url
        assert got[i].record_type == "revisit" or bytes(got[i].payload).decode() == (html or "")
    assert got.pop(None).record_type == "response"
    assert {k: v for k, v in found(read_records(index, f"{scratch}/w")).items() if k is not None} == expected(PAGES)


def test_selected_records_and_small_payloads(spark, scratch):
    index = write_archives(table(spark, PAGES, "page_id long, url string, html string"), f"{scratch}/w", least=100)
    got = found(read_records(index.where("page_id in (1, 5)"), f"{scratch}/w"))
    assert got == {k: v for k, v in expected(PAGES, 100).items() if k in (1, 5)}


def test_stored_pages(spark, small):
    rows = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html").collect()
    assert found(archived_pages(spark, small)) == expected([tuple(r) for r in rows])


def test_reading_is_spread_over_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 1 << 12)
    rows = [(i, "u", random.Random(i).randbytes(1500).hex()) for i in range(400)]
    index = write_archives(table(spark, rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/w")
    read = read_records(index, f"{scratch}/w").withColumn("task", F.spark_partition_id()).select("task", "page_id").collect()
    assert len({r.task for r in read}) >= 6 and sorted(r.page_id for r in read) == list(range(400))


def test_empty_table(spark, scratch):
    none = table(spark, PAGES, "page_id long, url string, html string").limit(0)
    assert read_records(write_archives(none, f"{scratch}/w"), f"{scratch}/w").count() == 0
