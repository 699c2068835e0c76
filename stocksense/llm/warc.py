"""Web archives: pages written as WARC records, and records read back with their segments put together.

Records are cut into segments above a size; the later ones name the first as
their origin.  Reading groups segments by origin, orders them by number,
checks the total length and undoes the chunked framing of the HTTP body.
Spark's text format writes and reads the files, so any store that it knows
will do and no archive is held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Bytes of an HTTP chunk, and of a record's block before it is cut into segments.
CHUNK, SEGMENT = 16 << 10, 1 << 20
RECORD_START = b"\r\nWARC/1."


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32."""
    groups = lambda digest: F.concat(*[F.lpad(F.conv(digest.substr(5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)])
    digits = F.transform(F.array(F.sha1(payload)), groups)[0]  # the lambda keeps Spark from hashing once for each group
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _cut(data: Column, size: int) -> Column:
    """A binary column in pieces of ``size`` bytes, none if it is empty."""
    starts = F.filter(F.sequence(F.lit(0), F.octet_length(data), F.lit(size)), lambda at: at < F.octet_length(data))
    return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)))


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", chunk: int = CHUNK, segment: int = SEGMENT, least: int = 0, per_file: int = 20_000) -> None:
    """Write a record for each row (``page_id``, ``url``, ``html``) to compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    lowest id is a response and the others are revisits that refer to it.  A
    null payload is empty.  Each row has a record of its own, named after its
    id and its place in the table, also where ids repeat or are null.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", F.monotonically_increasing_id().alias("row"))
    rows = pages.select(page.alias("page"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", payload_digest(F.col("body")))
    firsts = rows.where(F.octet_length("body") >= least).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    rows = rows.join(firsts.where("n > 1").drop("n"), "digest", "left")
    revisit = (F.octet_length("body") >= least) & (F.col("page") > F.col("first"))
    framed = F.array_join(F.transform(_cut(F.col("body"), chunk), lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(END), c.cast("string"), F.lit(END))), "")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    block = F.when(revisit, F.concat(F.lit(head + "Content-Length: "), F.octet_length("body").cast("string"), F.lit(END + END))).otherwise(
        F.concat(F.lit(head + "Transfer-Encoding: chunked\r\n\r\n"), framed, F.lit("0\r\n\r\n"))
    )
    own = lambda page: F.concat(page["row"].cast("string"), F.lit(":"), F.coalesce(page["page_id"].cast("string"), F.lit("")), F.lit(">"))
    name = lambda page: F.concat(F.lit("<urn:page:"), own(page))
    records = rows.select("page", "url", "digest", "first", F.coalesce(revisit, F.lit(False)).alias("revisit"), block.cast("binary").alias("block"))
    parts = records.select("*", F.octet_length("block").alias("total"), F.posexplode(_cut(F.col("block"), segment)).alias("k", "part")).drop("block")
    later, several, last = F.col("k") > 0, F.col("total") > segment, (F.col("k") + 1) * segment >= F.col("total")
    line = lambda key, value, when=F.lit(True): F.when(when, F.concat(F.lit(key + ": "), value, F.lit(END))).otherwise("")
    number = (F.col("k") + 1).cast("string")
    kind = F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(later, F.concat(F.lit("<urn:segment:"), number, F.lit(":"), own(F.col("page")))).otherwise(name(F.col("page")))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), ~later),
        line("WARC-Refers-To", name(F.col("first")), ~later & F.col("revisit")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ~later & F.col("revisit")),
        line("WARC-Segment-Number", number, several),
        line("WARC-Segment-Origin-ID", name(F.col("page")), later),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), later & last),
        line("Content-Type", F.lit("application/http; msgtype=response"), ~later),
        line("Content-Length", F.octet_length("part").cast("string")),
        F.lit(END),
        F.col("part").cast("string"),
    )
    written = parts.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip")
    written.option("maxRecordsPerFile", per_file).text(path)


def page_id(record_id: Column) -> Column:
    """The text of the page id in a record id of ``write_archives``, empty if it was null."""
    return F.regexp_extract(record_id, "(?s)^<urn:page:[0-9]+:(.*)>$", 1)


def _headers(data: bytes) -> tuple[dict[str, str], int]:
    """The named fields at the start of ``data``, after its first line, and where the rest begins."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return {}, len(data)
    fields = (line.partition(":") for line in data[:end].decode("utf-8", "replace").split(END)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, end + 4


def unchunk(data: bytes) -> tuple[bytes, bool]:
    """The body in chunked transfer framing, and whether it came to its proper end."""
    parts, at = [], 0
    while (end := data.find(b"\r\n", at)) >= 0:
        try:
            size = int(data[at:end].split(b";")[0], 16)
        except ValueError:
            return b"".join(parts), False
        if size == 0:
            return b"".join(parts), True
        parts.append(data[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            break
        at = end + 4 + size
    return b"".join(parts), False


_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "digest": "warc-payload-digest", "origin": "warc-segment-origin-id"}
#: Fields of a record that are returned as they stand.
COLUMNS = ["record_id", "record_type", "target_uri", "refers_to", "digest"]
_NUMBERS = {"number": "warc-segment-number", "total": "warc-segment-total-length"}


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path`` as they are stored, each with its ``block`` of bytes.

    ``complete`` is false if a record ends before its stated length.  Text
    that looks like the start of a record is put back; in archives that
    aren't compressed, this fails where Spark cuts a file at such text.
    """
    raw = spark.read.option("lineSep", RECORD_START.decode()).text(path)
    raw = raw.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))

    def parsed(data: bytes, fields: dict[str, str], start: int) -> dict:
        size = int(fields.get("content-length", 0))
        row = {name: fields.get(key) for name, key in _FIELDS.items()} | {name: int(fields[key]) if key in fields else None for name, key in _NUMBERS.items()}
        return row | {"block": data[start : start + size], "complete": len(data) - start >= size}

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, rows, held = None, [], 0
        for batch in stream:
            for value, file in zip(batch.column("value"), batch.column("file").to_pylist()):
                value = value.as_py()
                if pending and pending[0] == file and pending[2] + int(pending[1].get("content-length", 0)) > sum(map(len, pending[3])):
                    pending[3].extend([RECORD_START, value])
                    continue
                if pending:
                    rows.append(parsed(b"".join(pending[3]), *pending[1:3]))
                    held += len(rows[-1]["block"])
                fields, start = _headers(value)
                pending = (file, fields, start, [value]) if "warc-type" in fields else None
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if pending:
            rows.append(parsed(b"".join(pending[3]), *pending[1:3]))
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, pa.string()) for n in _FIELDS] + [(n, pa.int64()) for n in _NUMBERS] + [("block", pa.binary()), ("complete", pa.bool_())])
    return raw.mapInArrow(run, ", ".join([f"{n} string" for n in _FIELDS] + [f"{n} long" for n in _NUMBERS] + ["block binary", "complete boolean"]))


def reassemble(segments: DataFrame) -> DataFrame:
    """One row per record: the segments of each origin in order of their numbers, as one ``block``.

    ``complete`` needs all numbers from 1 and the stated total length.  A
    segment that is stored twice counts once; later segments whose first is
    missing are left out.
    """
    whole = segments.where("number is null")
    part = F.struct("number", "block", "complete", "total")
    origin = F.coalesce(F.when(F.col("number") > 1, F.col("origin")), F.col("record_id"))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    grouped = segments.where("number is not null").groupBy(origin.alias("of")).agg(
        *[first(c) for c in COLUMNS], F.array_sort(F.collect_set(part)).alias("parts")
    )
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = grouped.where("record_id is not null").withColumn("block", block)
    proper = F.forall("parts", lambda p: p["complete"]) & (F.size("parts") == F.array_max("parts.number")) & (F.octet_length("block") == F.array_max("parts.total"))
    columns = [*COLUMNS, "block"]
    return whole.select(*columns, "complete").unionByName(joined.select(*columns, F.coalesce(proper, F.lit(False)).alias("complete")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """HTTP records of the archives below ``path`` with their ``payload``.

    ``digest`` is the payload's as the record states it.  ``payload_length`` is what a revisit, which has no payload, states for the
    page; of other records it is the payload's own.  ``complete`` also tells
    whether chunked framing came to its end.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            payloads, lengths, complete = [], [], []
            for block, kind, sound in zip(batch.column("block"), batch.column("record_type").to_pylist(), batch.column("complete").to_pylist()):
                block = block.as_py()
                fields, start = _headers(block)
                body = block[start:]
                if "chunked" in fields.get("transfer-encoding", "").lower():
                    body, ended = unchunk(body)
                    sound = sound and ended
                stated = fields.get("content-length", "")
                lengths.append(int(stated) if kind == "revisit" and stated.isdigit() else len(body))
                payloads.append(body)
                complete.append(sound)
            kept = [batch.column(c) for c in columns]
            yield pa.record_batch([*kept, pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64()), pa.array(complete)], [*columns, "payload", "payload_length", "complete"])

    columns = COLUMNS
    schema = ", ".join(f"{c} string" for c in columns) + ", payload binary, payload_length long, complete boolean"
    return reassemble(read_segments(spark, path)).mapInArrow(run, schema)
