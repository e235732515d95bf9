"""Write and read WARC archives: one compressed member for each record.

Archives are written and read with Spark's own text files, so they can lie wherever
Spark's tables can.  A reader splits large archives: each task gets a range of bytes,
looks for the mark that starts a gzip member, and owns the records that start in its range
(it reads on past the end to finish the last).  The mark can also occur inside compressed
data, so every candidate must decompress to a WARC header; what doesn't is put back
between the pieces it came from.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
#: Spark's text reader would decompress files that end in .gz, each in one task.  Hadoop looks
#: up a file's codec by the nearest known ending in sorted order, and takes none if that isn't
#: the file's own.  An ending just behind .gz thus leaves these files as they are, in ranges.
#: The setting's name has another prefix in Spark's own build of Hadoop.
AS_STORED = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"} | {
    f"{prefix}io.compress.passthrough.extension": ".\x01.gz" for prefix in ("", "org.apache.hadoop.shaded.")
}
RECORD = "record_id string, record_type string, uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def write_archives(pages: DataFrame, path: str, *, id_col: str, uri_col: str, payload_col: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row as a record; a new folder `path` gets an archive for each task.

    Of records with equal payloads, the one with the smallest id is a `response` and the
    others are `revisit` records that refer to it and don't repeat the payload.  Strings are
    written in UTF-8; null payloads are empty, and a null uri is left out.  Ids tell records
    apart: repeated ids with equal payloads are all responses.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"))
    rows = rows.join(firsts, "digest").select(
        F.col("id").cast("string"), "uri", "digest", F.when(F.col("id") != F.col("first"), F.col("first").cast("string")).alias("first"),
        F.length("payload").cast("long").alias("size"), F.when(F.col("id") != F.col("first"), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    members = rows.mapInArrow(_writer(date), "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").text(path)


def _writer(date: str):
    def write(batches):
        for batch in batches:
            members = []
            for row in batch.to_pylist():
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = member.compress(_record(date=date, **row)) + member.flush()
                # The text writer ends each row with a zero byte.  That is also how a member
                # ends, whose last bytes are its size; after a member of 16 MB or more the
                # byte is padding, which readers of gzip files skip.
                members.append(member.removesuffix(b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    return write


def _record(*, id: str, uri: str | None, digest: str, first: str | None, size: int, payload: bytes, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": "revisit" if first is not None else "response",
        "WARC-Record-ID": f"<urn:record:{id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and "".join(uri.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": first and f"<urn:record:{first}>",
        "WARC-Profile": first and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed archives below `path`, whatever their names end in.

    `payload` is what the record holds after its HTTP header; `payload_digest` is that of
    the record's header, without its algorithm's name.  `payload_bytes` is the size of the
    full payload, which a revisit states but doesn't repeat.  Members that aren't WARC
    records and damaged members are skipped.
    """
    reader = spark.read.options(**AS_STORED).option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1"))
    pieces = reader.text(path).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    whole = pieces.mapInArrow(_whole, RECORD)
    # A record may be cut at a false mark just behind the end of its task's range.
    cut = pieces.mapInArrow(_cut, "file string, start long, part long, piece binary").groupBy("file").applyInArrow(_rejoined, RECORD)
    return whole.union(cut)


def _members(batches):
    """Pieces put together again: file, start of the range, whether complete, bytes."""
    file = start = None
    member = b""
    for batch in batches:
        for piece, name, begin in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (name, begin) != (file, start):
                if member:
                    yield file, start, _parsed(member) is not None, member
                file, start, member = name, begin, b""
                if begin == 0:
                    continue  # what is before the first mark
            candidate = MAGIC + piece
            if _opens(candidate) and member:
                yield file, start, _parsed(member) is not None, member
                member = b""
            member += candidate
    if member:
        yield file, start, _parsed(member) is not None, member


def _opens(member: bytes) -> bool:
    """Whether the bytes start a compressed WARC record."""
    try:
        return zlib.decompressobj(31).decompress(member[:4096], 5) == b"WARC/"
    except zlib.error:
        return False


def _parsed(member: bytes) -> dict | None:
    """The record of a complete member."""
    stream = zlib.decompressobj(31)
    try:
        data = stream.decompress(member)
    except zlib.error:
        return None
    if not stream.eof or not data.startswith(b"WARC/"):
        return None
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields.get("content-length", len(block)))]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(http)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "refers_to": fields.get("warc-refers-to"), "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload), "payload": payload,
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])


def _whole(batches):
    rows, size = [], 0
    for _, _, complete, member in _members(batches):
        if complete:
            rows.append(_parsed(member))
            size += len(rows[-1]["payload"])
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(rows, _schema())
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _schema())


def _cut(batches):
    for part, (file, start, complete, member) in enumerate(_members(batches)):
        if not complete:
            row = {"file": file, "start": start, "part": part, "piece": member}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), ("start", pa.int64()), ("part", pa.int64()), ("piece", pa.binary())]))


def _rejoined(table: pa.Table) -> pa.Table:
    """Records whose pieces lie in neighbouring ranges of one file."""
    rows, member = [], b""
    for piece in table.sort_by([("start", "ascending"), ("part", "ascending")])["piece"].to_pylist():
        member = piece if _opens(piece) else member + piece
        if record := _parsed(member):
            rows.append(record)
            member = b""
    return pa.Table.from_pylist(rows, _schema())


def record_number(column: str) -> Column:
    """The id that a record was written with, where it was a whole number."""
    return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")
