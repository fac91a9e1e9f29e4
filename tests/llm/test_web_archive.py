import gzip
import hashlib
import os

from llm.made_up import sentence
from pyspark.sql import functions as F

from fieldkit.llm import web_archive

SCHEMA = "page_id long, url string, html string, key string, digest string"


def test_pages_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    shared = "<p>" + "é" * 60
    pages = [(i, f"https://User@Www{i % 5}.Example.com:80/a b/{i % 9}?q={i}#top", [shared, "short", sentence(i), None, "\r\n\r\n"][i % 5]) for i in range(-3, 90)]
    pages += [(None, None, "no id"), (95, None, shared), (96, "no scheme/ü", ""), (97, "http://[odd\r\nX: y", shared), (98, "http://a.b/", "x" * 99), (99, "http://a.b/", "x" * 99)]
    table = spark.createDataFrame([(*p, "k", "d") for p in pages], SCHEMA).repartition(5)
    folder = f"{tmp_path}/archive"
    web_archive.write_archives(table, folder)
    back = web_archive.read_captures(spark, folder, web_archive.look_up(spark, folder, table)).collect()
    first = min(p[0] for p in pages if p[2] == shared)
    want = []
    for page_id, _, html in pages:
        raw = (html or "").encode()
        revisit = html == shared and page_id != first
        want.append((page_id, "revisit" if revisit else "response", first if revisit else None, len(raw), hashlib.sha256(raw).hexdigest(), None if revisit else raw))
    key = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"]) for r in back), key=key) == sorted(want, key=key)
    # The files are plain gzip members that any reader of the format can follow.
    name = sorted(os.listdir(f"{folder}/archives"))[0]
    assert gzip.open(f"{folder}/archives/{name}").read().startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_lookups_of_other_pages_and_repeated_rows(spark, tmp_path):
    rows = [(1, "http://a.com/x", "one"), (1, "http://a.com/x", "two"), (2, "http://b.com/", "three")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    wanted = spark.createDataFrame([(1, "https://A.com/x"), (9, "http://a.com/x"), (2, "http://zz.com/")], "page_id long, url string")
    found = web_archive.read_captures(spark, f"{tmp_path}/a", web_archive.look_up(spark, f"{tmp_path}/a", wanted))
    assert sorted(bytes(r["payload"]) for r in found.collect()) == [b"one", b"two"]
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/b")
    assert web_archive.look_up(spark, f"{tmp_path}/b", wanted).count() == 0


def test_keys_reverse_hosts(spark):
    urls = ["http://m.News.org:8080/a?b#c", "news.org", "x://u@news.org?q"]
    keys = spark.createDataFrame([(u,) for u in urls], "url string").select(web_archive.url_key(F.col("url"))).collect()
    assert [k[0] for k in keys] == ["org,news,m)/a?b", "org,news)/", "org,news)?q"]
