"""Write web pages to WARC archives and build an index of all captures from them.

Spark's text writer makes the archives: a WARC record ends with two line breaks, which is
what the writer puts behind each row. Pages with equal payloads share one response
record; the others are revisits that refer to it and carry no payload.

Each archive, read back, gives a run of captures sorted by URL key and time. The runs are
split by ranges of the key, and each range merges its runs with a loser tree, so the
capture histories come out in global order without any task seeing the whole index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.storage import cut_lineage

#: Records in one archive file; a file is read as a whole.
RECORDS_PER_FILE = 4000
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _sha1_base32(payload: str) -> Column:
    """SHA-1 in base 32: ten hexadecimal digits are eight digits of base 32."""
    digits = [
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*digits), _HEX32, _BASE32)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` to gzipped files in ``path``.

    ``pages`` needs ``page_id``, ``url``, ``html`` and ``captured_at`` (a timestamp).
    Of the pages with equal payloads of at least ``min_bytes``, the one with the largest
    id is written as a response and the others as revisits.
    """
    clean = lambda text: F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x20\x7F]+", "")
    payloads = pages.select(
        "page_id",
        clean("url").alias("url"),
        F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", _sha1_base32("html"))
    originals = payloads.groupBy("digest").agg(F.max("page_id").alias("original"))
    size = F.octet_length("html")
    revisit = (size >= min_bytes) & (F.col("page_id") < F.col("original"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", size.cast("string")),
        F.lit("\r\n"),
    )
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit(_REVISIT)), line("WARC-Refers-To", uri(F.col("original")))
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("body").cast("string")),
        F.lit("\r\n"),
    )
    payloads.join(originals, "digest").withColumn("body", body).select(
        F.concat(header, "body").alias("value")
    ).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that captures of a site sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {name: value for name, _, value in (x.partition(": ") for x in lines)}


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Offset, WARC headers, HTTP headers and payload of each record of an archive."""
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at)
        warc = _headers(archive[at:start])
        end = start + 4 + int(warc["Content-Length"])
        body = archive.index(b"\r\n\r\n", start + 4, end)
        yield at, warc, _headers(archive[start + 4 : body]), archive[body + 4 : end]
        at = end + 4


_CAPTURE = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "archive": pa.string(),
        "record_offset": pa.int64(),
    }
)
_CAPTURE_DDL = (
    "url_key string, captured_at string, page_id string, payload_bytes long,"
    " payload_digest string, record_type string, refers_to string, archive string,"
    " record_offset long"
)


def _order(capture: dict[str, Any]) -> tuple[str, str, str, int]:
    return capture["url_key"], capture["captured_at"], capture["archive"], capture["record_offset"]


def _capture_run(name: str, archive: bytes) -> list[dict[str, Any]]:
    """The captures of one archive in index order."""
    run = []
    bare = lambda uri: uri.removeprefix("<urn:page:").removesuffix(">")
    for offset, warc, http, payload in records(archive):
        revisit = warc["WARC-Type"] == "revisit"
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{name}: the payload at {offset} does not match its digest")
        run.append(
            {
                "url_key": url_key(warc["WARC-Target-URI"]),
                "captured_at": warc["WARC-Date"],
                "page_id": bare(warc["WARC-Record-ID"]) or None,
                "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                "payload_digest": digest,
                "record_type": warc["WARC-Type"],
                "refers_to": bare(warc["WARC-Refers-To"]) if revisit else None,
                "archive": name,
                "record_offset": offset,
            }
        )
    return sorted(run, key=_order)


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, the root the winner."""

    def __init__(self, runs: list[list[dict[str, Any]]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.keys = [self._key(head) for head in self.heads]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    @staticmethod
    def _key(head):
        return (1,) if head is None else (0, _order(head))

    def _play(self, winner: int) -> None:
        """Send a run's head up from its leaf; the first to reach an empty node waits there."""
        node = (winner + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self.keys[self.losers[node]] < self.keys[winner]:
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[dict[str, Any]]:
        while self.runs and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self.keys[winner] = self._key(self.heads[winner])
            self._play(winner)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives in ``path``; those of one archive follow in order."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                file = name.as_py().rpartition("/")[2]
                run = _capture_run(file, gzip.decompress(content.as_py()))
                yield pa.RecordBatch.from_pylist(run, schema=_CAPTURE)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(parse, _CAPTURE_DDL)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[dict[str, Any]]] = {}
    for batch in batches:
        for capture in batch.to_pylist():
            runs.setdefault(capture["archive"], []).append(capture)
    for run in runs.values():
        run.sort(key=_order)  # one pass, as pieces of a run mostly arrive in order
    merged, part = LoserTree(list(runs.values())), []
    for capture in merged:
        part.append(capture)
        if len(part) == 10_000:
            yield pa.RecordBatch.from_pylist(part, schema=_CAPTURE)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema=_CAPTURE)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in ``path``, in global order of URL key and time.

    Returns ``url_key``, ``captured_at``, ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to``, ``archive`` and
    ``record_offset``. A URL captured very often spreads over several ranges by time.
    """
    runs = cut_lineage(read_runs(spark, path))
    ranges = runs.repartitionByRange("url_key", "captured_at", "archive", "record_offset")
    return ranges.mapInArrow(_merge, _CAPTURE_DDL)


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 0) -> DataFrame:
    """Write the pages to archives in ``path``, a new folder, and index what they hold.

    Null payloads count as empty, null URLs as an empty URL, null times as 1970. A page
    with a null id is a response of its own. Rows that repeat an id each get a record.
    """
    id_type = pages.schema["page_id"].dataType
    write_archives(pages, path, min_bytes)
    return capture_index(pages.sparkSession, path).withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )
