import base64
import hashlib
import random

from pyspark.sql import functions as F

from panelkit.llm.web_archive import archive_pages, merge_runs, url_key, utc_date

# Made-up pages, among them payloads that look like records or have record separators.
PAGES = [
    (1, "http://www.Example.com:80/b#top", "<p>é</p>"), (2, "http://example.com/a", "<p>é</p>"), (3, None, None),
    (4, "https://example.com/a\r\nX: y", "WARC/1.1\r\n\r\nbody\r\n\r\n"), (5, "http://a.example.com", ""),
    (9, "http://example.com/b", "<p>é</p>"), (10, "http://example.org/", "line\n" * 20_000),
]


def test_archives_read_back_in_order(spark):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string")
    rows = archive_pages(pages, pages_per_archive=2).collect()
    last = {html or "": page for page, _, html in PAGES}
    expected = {}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        kept = last[html or ""]
        expected[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          "response" if kept == page else "revisit", None if kept == page else kept)
    assert {row.page_id: tuple(row)[1:5] for row in rows} == expected
    order = [(row.url_key, row.captured_at, row.page_id) for row in rows]
    assert order == sorted(order)
    assert archive_pages(pages.limit(0)).collect() == []


def test_small_payloads_are_always_written(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert {row.record_type for row in archive_pages(pages, least_bytes=100).collect()} == {"response"}


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(3)
    for count in range(9):
        runs = [sorted((pick.randint(0, 9),) for _ in range(pick.randint(0, 6))) for _ in range(count)]
        assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_keys():
    assert url_key("HTTPS://user@www.Example.com:443/Path?q=1#part") == "com,example)/Path?q=1"
    assert url_key("example.com:8080") == "com,example:8080)/"


def test_dates_are_in_utc_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Asia/Kathmandu", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            # The last one is an hour that New York has twice.
            times = spark.createDataFrame([(0,), (1_577_836_800,), (1_604_210_400,)], "s long")
            dates = times.select(utc_date(F.timestamp_seconds("s"))).collect()
            assert [row[0] for row in dates] == ["1970-01-01T00:00:00Z", "2020-01-01T00:00:00Z", "2020-11-01T06:00:00Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
