"""WARC archives of web pages and their globally ordered capture index.

Pages are written as WARC 1.1 records. A page whose payload another page has
already is written as a revisit, without the payload. Reading an archive file
back gives a run of captures, sorted by URL key and timestamp. The runs are
merged by range: every range of the index takes its piece of each run and
merges them with a loser tree, so the index is in order over all files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.tables import read_corpus, saved
from adpulse.session import new_workspace

CRLF = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
# Digits of Spark's conv() in base 32, and those of RFC 4648 in the same order.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURE_SCHEMA = ("url_key string, timestamp string, page_id bigint, record_type string, "
                  "payload_digest string, payload_bytes bigint, refers_to bigint, "
                  "file string, offset bigint, length bigint")
CAPTURE = pa.schema([(n, pa.int64() if t == "bigint" else pa.string())
                     for n, t in (c.split() for c in CAPTURE_SCHEMA.split(", "))])


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32 (RFC 4648): 8 digits for every 10 of the hex form."""
    digest = F.sha1(payload)
    return F.translate(F.concat(*[
        F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]),
        CONV_DIGITS, BASE32_DIGITS)


def _record(date: str) -> Column:
    """Text of one WARC record, without the two line ends that close it."""
    revisit = F.col("refers_to").isNotNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
                     F.concat(F.lit("urn:page:"), page))
    fields = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), page, F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        # A revisit has no payload to measure; this extension field keeps its size.
        F.concat(F.lit("Payload-Length: "), "payload_bytes"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit(""), block]
    return F.concat_ws(CRLF, *fields)


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
               revisit_bytes: int = 0, records_per_file: int = 2000) -> None:
    """Write one WARC record per row of ``pages`` into new files under ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (NULL: an empty payload). Of
    rows with equal payloads of at least ``revisit_bytes`` bytes, those with the
    smallest ``page_id`` are responses and the others revisit it. Pages without an
    id revisit such a page too, or are all responses if none has an id. Files are
    gzipped whole.
    """
    keyed = (pages.select(F.col("page_id").cast("long"), "url",
                          F.coalesce("html", F.lit("")).alias("payload"))
             .withColumn("payload_bytes", F.octet_length("payload"))
             .withColumn("digest", payload_digest(F.col("payload"))))
    # Counted per task before the shuffle: a payload that a third of all pages
    # have is one row per task. The join back splits such a payload; it hashes
    # the repeated digests, so that payloads stream through it unsorted.
    first = (keyed.where(F.col("payload_bytes") >= revisit_bytes)
             .groupBy("digest", "payload_bytes").agg(F.min("page_id").alias("first_id"),
                                                     F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "payload_bytes", "first_id").hint("shuffle_hash"))
    refers = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    (keyed.join(first, ["digest", "payload_bytes"], "left")
     .withColumn("refers_to", refers).select(_record(date).alias("value"))
     .write.option("lineSep", CRLF + CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """Sort key of a URL: host parts in reverse, without scheme and ``www``."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # not a URL that can be split, such as an open bracket
        return url.lower()


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Header fields, block, offset and length of every record of a WARC file.

    One record is in memory at a time.
    """
    at = 0
    while version := file.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record at byte {at}: {version[:20]!r}")
        lines = list(iter(file.readline, b"\r\n"))
        fields = dict(line[:-2].decode().split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        block = file.read(size)
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        length = len(version) + sum(map(len, lines)) + 2 + size + 4
        yield fields, block, at, length
        at += length


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name, rows = path.as_py().rpartition("/")[2], []
            for head, block, offset, length in read_records(gzip.open(pa.BufferReader(content.as_buffer()))):
                size, digest = int(head["Payload-Length"]), head["WARC-Payload-Digest"][5:]
                if head["WARC-Type"] == "response":
                    payload = block[block.index(b"\r\n\r\n") + 4:]
                    size = len(payload)
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"],
                             _page(head["WARC-Record-ID"]), head["WARC-Type"], digest, size,
                             _page(head.get("WARC-Refers-To")), name, offset, length))
            rows.sort(key=capture_order)
            yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE.names, r)) for r in rows], CAPTURE)


def capture_order(row: tuple) -> tuple:
    """URL key, timestamp, then the place in the archive."""
    return row[0], row[1], row[7], row[8]


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Every inner node keeps the run that lost there, so a new row only plays
    against the runs on its way to the root.
    """
    feeds = [iter(r) for r in runs]
    k = len(feeds)

    def pull(i: int) -> tuple:
        row = next(feeds[i], None)
        return (True,) if row is None else (False, capture_order(row), i, row)

    heads = [pull(i) for i in range(k)]
    losers = [0] * max(k, 1)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    winner = play(1) if k else 0
    while k and not heads[winner][0]:
        yield heads[winner][3]
        heads[winner] = pull(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(row[7], []).append(row)
    for run in runs.values():
        run.sort(key=capture_order)  # pieces of a run arrive in order: one pass
    out: list[tuple] = []
    for row in merge_runs(runs.values()):
        out.append(row)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), CAPTURE.types)], schema=CAPTURE)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), CAPTURE.types)], schema=CAPTURE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archive files under ``path``, in global order.

    One row per record: URL key, timestamp, page id, type, digest and size of
    the payload (recomputed from the bytes where the record has them), the page
    it refers to, and the record's place in the unzipped file. A damaged file
    raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    captures = saved(files.mapInArrow(_captures, CAPTURE_SCHEMA), "captures")
    return (captures.repartitionByRange("url_key", "timestamp", "file", "offset")
            .mapInArrow(_merge_range, CAPTURE_SCHEMA))


def archive_pages(pages: DataFrame, **settings) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read them back.

    An empty table gives an empty result; other columns are ignored.
    """
    path = f"{new_workspace(pages.sparkSession, 'warc')}/archive"
    write_warc(pages, path, **settings)
    return read_warc(pages.sparkSession, path)


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every page archived and read back, equal payloads stored once."""
    return archive_pages(read_corpus(spark, base, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
