"""WARC archives of web pages and the merged index of their captures.

Archives are written by Spark's text writer: a WARC record ends with two line
breaks, which the writer puts after each value.  A page whose payload equals
that of a page with a larger id becomes a revisit record without the payload.

Reading an archive gives one run of captures in order of URL key and time.  The
runs' captures are dealt out by range of that order, and each task merges the
parts of the runs it got with a loser tree, so the whole index is in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import materialize, read_table, text_or_empty
from panelkit.session import fresh_dir

CRLF = "\r\n"
PAGES_PER_ARCHIVE = 2_000
#: 2020-01-01 00:00:00 UTC, when page 0 counts as captured unless a column says otherwise.
FIRST_CAPTURE = 1_577_836_800
INDEX_SCHEMA = """url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string,
                  record_type string, refers_to long, archive string, record_offset long"""
_ORDER = ["url_key", "captured_at", "page_id"]


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def utc_date(time: Column) -> Column:
    """A time as archives write it, whatever the time zone of the session."""
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(time))
    return F.concat(F.translate((F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_1970).cast("string"), " ", "T"), F.lit("Z"))


def _record(captured_at: Column) -> Column:
    """A page's whole record but for the two line breaks at its end."""
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    # A line break inside a URL would end its header.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), utc_date(captured_at)),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *headers), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, archive_dir: str, captured_column: str | None = None,
                   least_bytes: int = 0, pages_per_archive: int = PAGES_PER_ARCHIVE) -> None:
    """Write every page (page_id, url, html) as a WARC record below archive_dir.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    largest page_id is written whole and the others as revisits of it.  A null
    html is an empty payload; a null url leaves out the record's target URI.
    """
    time = F.col(captured_column) if captured_column else F.timestamp_seconds(F.col("page_id") + FIRST_CAPTURE)
    payload = text_or_empty("html")
    rows = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), "url", time.alias("captured_at"), payload.alias("payload"),
        base32_sha1(payload).alias("digest"))
    copies = materialize(
        rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1").select("digest", "kept"),
        "equal-payloads")
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    (rows.join(copies, "digest", "left").withColumn("refers_to", refers_to)
     .select(_record(F.col("captured_at")).alias("value"))
     .write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", pages_per_archive).text(archive_dir))


def url_key(url: str) -> str:
    """A URL in sort-friendly form: host labels reversed, no scheme, `www.`, port 80/443 or fragment."""
    found = re.match(r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?([^/?#]*)([^#]*)", url.strip(), re.IGNORECASE)
    host = re.sub(r"^www\d*\.|:(80|443)$", "", found[1].rpartition("@")[2].lower())
    name, colon, port = host.partition(":")
    return f"{','.join(reversed(name.split('.')))}{colon}{port}){found[2] or '/'}"


def parse_archive(content: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """The records of one archive: offset, WARC headers, HTTP headers and payload."""
    def fields(lines: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in lines.decode("utf-8").split(CRLF)[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    place = 0
    while place < len(content):
        end = content.index(b"\r\n\r\n", place)
        headers = fields(content[place:end])
        begin, end = end + 4, end + 4 + int(headers["content-length"])
        split = content.find(b"\r\n\r\n", begin, end)
        http = fields(content[begin:split]) if split >= 0 else {}
        yield place, headers, http, content[split + 4 : end] if split >= 0 else content[begin:end]
        place = end + 4


def _capture(archive: str, offset: int, headers: dict, http: dict, payload: bytes) -> tuple:
    page = lambda name: int(headers[name].strip("<>").rpartition(":")[2]) if name in headers else None
    revisit = headers["warc-type"] == "revisit"
    size = int(http.get("content-length", 0)) if revisit else len(payload)
    digest = (headers["warc-payload-digest"].partition(":")[2] if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    key = url_key(headers["warc-target-uri"]) if headers.get("warc-target-uri") else ""
    return (key, headers["warc-date"], page("warc-record-id"), size, digest, headers["warc-type"],
            page("warc-refers-to"), archive, offset)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's captures as one sorted run."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            content = content.as_py()
            if content[:2] == b"\x1f\x8b":
                content = gzip.decompress(content)
            captures = sorted(_capture(path.as_py(), *record) for record in parse_archive(content))
            if captures:
                yield _batch(captures)


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(),
             pa.int64()]
    names = [part.split()[0] for part in INDEX_SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*captures), kinds)], names=names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each next item costs one comparison a level."""
    count = len(runs)
    rest = [iter(run) for run in runs]
    heads = [next(run, None) for run in rest]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return heads[a] <= heads[b]

    # Leaf k hangs at node count + k; an inner node keeps the loser of the match played there.
    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if before(left, right) else (right, left)
    winner = winners[1] if count > 1 else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        node = (winner + count) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for capture in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(capture[7], []).append(capture)
    # A shuffle does not promise to keep a run's order; sorting an ordered run again is one pass.
    for run in runs.values():
        run.sort()
    merged: list[tuple] = []
    for capture in merge_runs(list(runs.values())):
        merged.append(capture)
        if len(merged) == 10_000:
            yield _batch(merged)
            merged = []
    if merged:
        yield _batch(merged)


def capture_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """All captures of the archives in a folder, ordered by URL key, time and page.

    Plain and gzipped archives are read, each by one task that holds it whole.
    `payload_bytes` and `payload_digest` of a revisit are those of the full payload.
    """
    archives = spark.read.format("binaryFile").load(archive_dir).select("path", "content")
    runs = materialize(archives.mapInArrow(_read_runs, INDEX_SCHEMA), "capture-runs")
    return runs.repartitionByRange(*_ORDER).mapInArrow(_merge, INDEX_SCHEMA)


def archive_pages(pages: DataFrame, archive_dir: str | None = None, **options) -> DataFrame:
    """Write pages as WARC archives and return the index read back from them.

    One row per page, repeated rows included; pages without an id are left out,
    and an empty table gives an empty index.  Other columns are ignored.
    """
    spark = pages.sparkSession
    archive_dir = archive_dir or fresh_dir(spark, "archives")
    write_archives(pages, archive_dir, **options)
    return capture_index(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        "archive", "record_offset")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page and return the merged capture index."""
    return archive_pages(read_table(spark, data_dir, "pages"))
