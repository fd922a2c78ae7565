"""WARC archives: written by Spark, split into one gzip member for each record, and read back by offset.

``write_archives`` writes pages as records. Spark's text writer compresses each file as one gzip stream,
as many crawlers and tools do; a record in such a file can only be reached by inflating all before it.
``normalise`` mends any archives of this kind: it inflates each file's stream once, writes every record as a
gzip member of its own, and keeps an index of where each member stands. ``read_records`` reads records by it.

All files are read and written by Spark's own sources and sinks, so any store will do, and a lost
executor's files are written anew or not seen at all.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from eavflow.session import new_folder

#: Bytes of members after which an archive goes on in a new file, so that a task can hold a file.
FILE_BYTES = 16 << 20
_START = "WARC/1."  # every record starts with it, whatever the minor version
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)
_CONTENT = pa.schema({"kind": pa.string(), "archive": pa.string(), "part": pa.int32(), "value": pa.binary()})
_RECORD = pa.schema({"archive": pa.string(), "part": pa.int32(), "offset": pa.int64(), "type": pa.string(), "record": pa.string(), "uri": pa.string(),
                     "refers_to": pa.string(), "digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()})
_RECORD_DDL = ("archive string, part int, offset long, type string, record string, uri string, refers_to string, digest string, "
               "payload_bytes long, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)


def _base32(hexadecimal: Column) -> Column:
    """A SHA-1 digest from hexadecimal to base32: every 5 digits make 4."""
    fives = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: F.lpad(F.conv(F.substr(hexadecimal, k * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(fives, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC records to gzipped files in the new ``folder``.

    Of records whose payloads are equal and have ``least_bytes`` or more, the one with the largest page_id is a
    response and the others are revisits that refer to it. Rows that repeat that page_id are responses too, as
    are all rows where none has an id. A null html is an empty payload; a missing url is written as an
    empty one, and blanks and control characters in a url are escaped. ``date`` is when the pages were fetched.
    """
    at = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.col("bytes") >= least_bytes).groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("origin"), F.count("*").alias("n"))
             .where("n > 1 and origin is not null").select("of", "origin"))
    rows = rows.join(first, F.col("digest") == F.col("of"), "left")
    revisit = F.col("origin").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("origin"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), F.coalesce(_name(F.col("page_id")), F.lit("<urn:page:>")),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit(f"\r\nWARC-Date: {at}\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Truncated: length\r\nWARC-Refers-To: "), _name(F.col("origin")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
        F.lit("\r\n\r"))  # the writer adds the last line feed
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(folder)


def _records(chunks: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, bytes]]:
    """Whole records from streams that were cut at each ``_START``, also where a payload holds it."""
    source, record, wanted = "", b"", 0
    for name, chunk in chunks:
        if name != source or len(record) >= wanted:
            if len(record) < wanted:
                raise ValueError(f"{source} ends within a record")
            if record:
                yield source, record[:wanted]
            source, record, wanted = name, b"", 0
            if not chunk:
                continue  # what stands before the first record
        record = (record or b"") + _START.encode() + chunk
        if not wanted:
            head = record.find(b"\r\n\r\n")
            length = _LENGTH.search(record, 0, head + 2) if head > 0 else None
            if not length:
                raise ValueError(f"{source} holds a record without a length")
            wanted = head + 4 + int(length[1]) + 4
    if len(record) < wanted:
        raise ValueError(f"{source} ends within a record")
    if record:
        yield source, record[:wanted]


def _files(file_bytes: int):
    """The new files' contents, and where their members stand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ((n.as_py(), v.as_py()) for b in batches for n, v in zip(b.column("archive"), b.column("value")))
        archive, part, content, members = None, 0, bytearray(), []

        def done() -> pa.RecordBatch:
            # Without the last 0, which the text writer adds.
            rows = [("records", archive, part, bytes(memoryview(content)[:-1])), ("index", archive, part, " ".join(members).encode())]
            return _batch(rows, _CONTENT)

        for name, record in _records(chunks):
            if content and (name != archive or len(content) >= file_bytes):
                yield done()
                part, content, members = part + 1, bytearray(), []
            if name != archive:
                archive, part = name, 0
            member = gzip.compress(record, 6, mtime=0)
            members.append(f"{len(content)}+{len(member)}")
            content += member
            if member[-1]:  # a member ends with its size; from 16 MB on, that may not end with a 0
                content += b"\0"
        if content:
            yield done()
    return run


def normalise(spark: SparkSession, archives: str, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the records of the gzipped ``archives`` to new files in the new ``folder``, each as a gzip member of its own, with an index beside.

    Every archive gets a folder, and a new part after ``file_bytes``. Archives may hold any bytes. One that ends early or
    holds a record without a length is an error; an empty one has no records.
    """
    stream = spark.read.option("lineSep", _START).text(archives).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("archive"), F.col("value").cast("binary").alias("value"))
    (stream.mapInArrow(_files(file_bytes), "kind string, archive string, part int, value binary")
     .withColumn("value", F.col("value").cast("string"))
     .write.partitionBy("kind", "archive", "part").option("lineSep", "\0").text(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """archive, part, offset and length of every member that ``normalise`` wrote to ``folder``."""
    found = _written(spark, "index", spark.read.format("text").option("lineSep", "\0"), folder, "value string, archive string, part int")
    member = F.split("member", "[+]")
    return found.select("archive", "part", F.explode(F.split("value", " ")).alias("member")).select(
        "archive", "part", member[0].cast("long").alias("offset"), member[1].cast("long").alias("length"))


def _written(spark: SparkSession, kind: str, source: DataFrameReader, folder: str, schema: str) -> DataFrame:
    """Files of ``kind`` in ``normalise``'s folder; there are none if no archive held a record."""
    try:
        return source.load(f"{folder}/kind={kind}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _members(data: memoryview) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each member of a file."""
    at = 0
    while at < len(data):
        start, inflate, record = at, zlib.decompressobj(31), []
        while not inflate.eof:
            if at >= len(data):
                raise ValueError("a file ends within a member")
            record.append(inflate.decompress(data[at:at + (1 << 16)]))
            at = min(at + (1 << 16), len(data))
        at -= len(inflate.unused_data)
        while at < len(data) and not data[at]:
            at += 1
        yield start, b"".join(record)


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            archive, part, wanted, content = (batch.column(c)[row] for c in ("archive", "part", "members", "content"))
            data, rows, held = memoryview(content.as_buffer()), [], 0
            members = _members(data) if not wanted.is_valid else (
                (m["offset"], gzip.decompress(data[m["offset"]:m["offset"] + m["length"]])) for m in wanted.as_py())
            for offset, record in members:
                head, _, block = record.partition(b"\r\n\r\n")
                fields = _fields(head)
                http, _, payload = block[:-4].partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block[:-4])
                known = _fields(http).get("content-length") if fields.get("warc-truncated") else None
                rows.append((archive.as_py(), part.as_py(), offset, fields.get("warc-type"), fields.get("warc-record-id"),
                             fields.get("warc-target-uri"), fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                             int(known) if known else len(payload), payload))
                held += len(payload)
                if held > 1 << 20:
                    yield _batch(rows, _RECORD)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, _RECORD)


def read_records(spark: SparkSession, folder: str, members: DataFrame | None = None) -> DataFrame:
    """The records in ``normalise``'s ``folder``: all of them, or those that ``members``, rows of its index, name.

    Returns archive, part, offset, type, record (its id), uri, refers_to, digest (sha1: and base32), payload_bytes (of the whole
    payload, also where a revisit leaves it out) and payload.
    """
    files = _written(spark, "records", spark.read.format("binaryFile"), folder, "content binary, archive string, part int")
    if members is None:
        files = files.withColumn("members", F.lit(None).cast("array<struct<offset:long,length:long>>"))
    else:
        wanted = members.groupBy("archive", "part").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("members"))
        files = files.join(wanted, ["archive", "part"])
    return files.select("archive", "part", "members", "content").mapInArrow(_read, _RECORD_DDL)


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every row of ``pages``, as read back from
    archives that were written and normalised in a new shared folder."""
    folder = new_folder(pages.sparkSession, "warc")
    write_archives(pages, f"{folder}/raw", least_bytes)
    normalise(pages.sparkSession, f"{folder}/raw", f"{folder}/normalised")
    number = lambda c: F.nullif(F.regexp_extract(c, "<urn:page:(-?[0-9]*)>", 1), F.lit("")).cast("long")
    return read_records(pages.sparkSession, f"{folder}/normalised").select(
        number("record").alias("page_id"), "payload_bytes", F.substring_index("digest", ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
