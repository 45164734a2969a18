"""WARC archives written and read as streams of bounded chunks.

A payload longer than one chunk becomes a segmented record: a first record
and continuation records, tied together by record identifier and segment
number.  The writer cuts each payload where it is read from the table, so only
chunks are shuffled, joined and written; the reader never holds more than one.
Archives are gzipped text files that Spark writes, so they can live in any
store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
END = "\r\n\r\n"
CHUNK_SCHEMA = "record_id string, chunk int, record_type string, refers_to string, declared_digest string, declared_bytes long, chunk_bytes long, digest string, is_last boolean"


def _line(name: str, value: Column) -> Column:
    """One header line; nothing if the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _revisits(digests: DataFrame) -> DataFrame:
    """``(key, digest, refers_to)`` of the payloads that need not be stored: the page with the largest key has the same."""
    last = digests.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    return digests.join(last.filter("_n > 1").drop("_n"), "digest").filter(F.col("key") != F.col("refers_to")).select("key", "digest", "refers_to").distinct()


def records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of every page's payload, with the whole payload's length and SHA-1, and the page it revisits, if any.

    Of the pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one
    with the largest key is stored whole; the others refer to it and have one
    empty chunk.  Rows that repeat a key may have different payloads; each is
    judged by its own.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    whole = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.octet_length(body).alias("bytes"), F.sha1(body).alias("digest"), body.alias("body"))
    whole = whole.withColumn("row", F.monotonically_increasing_id())
    last = F.greatest(F.ceil(F.col("bytes") / chunk_bytes) - 1, F.lit(0)).cast("int")
    numbered = whole.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    chunks = numbered.withColumn("part", F.substring("body", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))).drop("body")
    known = chunks.join(_revisits(whole.select("key", "digest", "bytes")), ["key", "digest"], "left")
    stays = F.col("refers_to").isNull()
    return known.filter(stays | (F.col("chunk") == 0)).withColumns(
        {"last": F.when(stays, F.col("last")).otherwise(0), "part": F.when(stays, F.col("part")).otherwise(F.lit(b""))}
    )


def write_archives(found: DataFrame, path: str) -> None:
    """Write the rows of ``records`` as WARC/1.1 files: responses, segmented where long, and revisits.

    All chunks of a page leave one task and meet in one task, so sorting there
    puts a record's segments one after another in one file.
    """
    first, segmented = F.col("chunk") == 0, F.col("last") > 0
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    block_head = F.when(first, http).otherwise("")
    urn = lambda c, n: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.when(n > 0, F.concat(F.lit(":"), n.cast("string"))).otherwise(""), F.lit(">"))
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", urn(F.col("key"), F.col("chunk"))),
        _line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        _line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _line("X-Payload-Length", F.when(first, F.col("bytes"))),
        _line("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), urn(F.col("refers_to"), F.lit(0)))),
        _line("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("WARC-Segment-Number", F.when(segmented, F.col("chunk") + 1)),
        _line("WARC-Segment-Origin-ID", F.when(~first, urn(F.col("key"), F.lit(0)))),
        _line("WARC-Segment-Total-Length", F.when(segmented & (F.col("chunk") == F.col("last")), F.octet_length(http) + F.col("bytes"))),
        _line("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        _line("Content-Length", F.octet_length(block_head) + F.octet_length("part")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block_head.cast("binary"), F.col("part")).cast("string")
    in_order = found.sortWithinPartitions("row", "chunk")
    in_order.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Stream:
    """Bytes that arrive in pieces and leave in the sizes asked for."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def skip_breaks(self) -> bool:
        """Go to the next record; False at the end."""
        while not (rest := self.held.lstrip(b"\r\n")):
            if (piece := next(self.pieces, None)) is None:
                return False
            self.held = piece
        self.held = rest
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.held.find(mark)) < 0:
            self.held += next(self.pieces)
        out, self.held = self.held[:at], self.held[at + len(mark) :]
        return out

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held:
                self.held = next(self.pieces)
            out, self.held = self.held[:size], self.held[size:]
            size -= len(out)
            yield out


def _chunks(stream: _Stream) -> Iterator[tuple]:
    """A row of ``CHUNK_SCHEMA`` per record; a segmented payload's digest is carried from chunk to chunk."""
    digest = origin = None
    while stream.skip_breaks():
        fields = dict(re.findall(r"([\w-]+): ([^\r\n]*)", stream.until(END.encode()).decode("utf-8", "replace")))
        size, kind = int(fields["Content-Length"]), fields["WARC-Type"]
        number = int(fields.get("WARC-Segment-Number", 1)) - 1
        if kind != "continuation":
            head = stream.until(END.encode())
            size -= len(head) + len(END)
            digest, origin = hashlib.sha1(), fields
        for part in stream.take(size):
            digest.update(part)
        name = lambda f: m[1] if (m := re.match("<urn:page:([^:>]*)>", origin.get(f, ""))) else None
        is_last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        yield (
            name("WARC-Record-ID"), number, origin["WARC-Type"], name("WARC-Refers-To"), origin["WARC-Payload-Digest"].removeprefix("sha1:"),
            int(origin["X-Payload-Length"]), size, digest.hexdigest(), is_last,
        )


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives' chunk table: record identifier, chunk number, length, and the digest of the payload so far.

    Each gzipped file is read front to back by one task.  Lines end where an
    archive has an empty line, and none is longer than a chunk and a header.
    """
    lines = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary").alias("value"), F.input_file_name().alias("file"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((name, value) for batch in batches for name, value in zip(batch["file"], batch["value"]))
        following = next(rows, None)

        def one_file() -> Iterator[bytes]:
            nonlocal following
            name = following[0]
            while following and following[0] == name:
                value, following = following[1], next(rows, None)
                yield bytes(value) + END.encode()

        columns = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
        held: list[tuple] = []
        while following:
            for row in _chunks(_Stream(one_file())):
                held.append(row)
                if len(held) == 5000:
                    yield pd.DataFrame(held, columns=columns)
                    held = []
        yield pd.DataFrame(held, columns=columns)

    return lines.mapInPandas(parse, CHUNK_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: the digest and length found by reading a response, or declared by a revisit."""
    chunks = read_chunks(spark, path).filter("is_last")
    revisit = F.col("record_type") == "revisit"
    return chunks.select(
        "record_id", "record_type", "refers_to", F.col("declared_bytes").alias("payload_bytes"), F.when(revisit, F.col("declared_digest")).otherwise(F.col("digest")).alias("payload_digest"), (revisit | (F.col("digest") == F.col("declared_digest"))).alias("intact")
    )
