"""Round trip of web pages through packaged archives."""

import hashlib
import zipfile

from pyarrow import fs
from pyspark.sql import functions as F

from paysift.llm import archive
from paysift.llm.archive import archived_pages, members, read_archives, write_archives
from paysift.sources.tables import table


def expected(rows):
    last = {}
    for i, _, html in rows:
        body = (html or "").encode()
        last[body] = max(last.get(body, i), i)
    for i, _, html in rows:
        body = (html or "").encode()
        first = len(body) < 1000 or last[body] == i
        yield i, len(body), hashlib.sha1(body).hexdigest(), "response" if first else "revisit", None if first else last[body]


def test_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\n" * 200
    rows = [(1, "http://a.example/?q=é 1\n", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "x" * 999),
            (6, "u", "x" * 999), (7, "u", "x" * 1000), (9, "u", "x" * 1000), (8, "u", "x" * 1000), (10, "u", "y" * 9_000_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, refers_to string").repartition(3)
    packages = write_archives(pages, f"file://{tmp_path}")
    got = read_archives(packages).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted(expected(rows))
    bodies = {i: (html or "").encode() for i, _, html in rows}
    assert all(r.payload == bodies[r.page_id] for r in got if r.record_type == "response")
    assert {r.page_id: r.url for r in got}[2] is None


def test_null_and_repeated_ids(spark, tmp_path):
    x, y = "x" * 2000, "y" * 2000
    rows = [(1, x), (1, x), (1, y), (2, x), (None, x), (None, "z"), (None, y + y), (None, y + y)]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string").repartition(3)
    got = [(r.page_id, r.payload and r.payload.decode(), r.refers_to) for r in read_archives(write_archives(pages, f"file://{tmp_path}")).collect()]
    want = [(1, None, 2), (1, None, 2), (1, y, None), (2, x, None), (None, None, 2), (None, "z", None), (None, y + y, None), (None, y + y, None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_ranges_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "RANGE_BYTES", 1000)
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 256), 20) html").repartition(2)
    back = read_archives(write_archives(pages, f"file://{tmp_path}"))
    tasks = back.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and len(tasks) >= 8


def test_members_match_the_standard_library(spark, tmp_path, monkeypatch):
    """Both directory forms: the second one is forced by a low limit for classic fields."""
    for name, limit in (("classic", None), ("wide", 10)):
        if limit:
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        path = tmp_path / f"{name}.zip"
        with zipfile.ZipFile(path, "w") as package:
            package.comment = b"a comment"
            for k in range(5):
                package.writestr(f"member{k}", f"text {k} " * 10)
        with fs.LocalFileSystem().open_input_file(str(path)) as file:
            found = members(file)
            assert {k: file.read_at(n, at).decode() for k, (at, n) in found.items()} == {f"member{k}": f"text {k} " * 10 for k in range(5)}


def test_whole_table(spark, small):
    rows = [(r.page_id, r.url, r.html) for r in table(spark, small, "pages").collect()]
    assert sorted(map(tuple, archived_pages(spark, small).collect())) == sorted(expected(rows))


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path))).collect() == []
