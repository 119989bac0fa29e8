"""WARC archives: one gzip member per record, written and read by Spark tasks.

A page becomes a ``response`` record, or a ``revisit`` record when an earlier
page has the same payload.  Both carry an HTTP message head that states the
payload's length; only responses carry the payload.  The reader walks an
archive from front to back in small pieces: it inflates one member at a time,
frames the record by its content length, and checks both digests while the
bytes pass, so its memory doesn't depend on the archive's size.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import Scratch
from cardwatch.tables import read_table

ARCHIVE_BYTES = 256 << 20
PIECE_BYTES = 1 << 16
MIN_REVISIT_BYTES = 0

_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary, problem string")


class WarcError(ValueError):
    """A record that breaks the format or fails a digest."""


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int) -> str:
    """The record's name: always the same for a page, so repeated writes agree."""
    return f"<{uuid.uuid5(_NAMESPACE, f'page:{page_id}').urn}>"


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", "".join((url or "").splitlines())),
              ("WARC-Block-Digest", f"sha1:{digest(block)}"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("X-Page-ID", str(page_id)),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields[1:1] = [("WARC-Refers-To", record_id(refers_to)), ("X-Refers-To-Page-ID", str(refers_to)),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO, piece: int = PIECE_BYTES) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn; each must be used up before the next."""
    rest = stream.read(piece)

    def inflate() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not rest and not (rest := stream.read(piece)):
                raise WarcError("archive ends inside a record")
            out = unpacker.decompress(rest, piece)
            rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if out:
                yield out
        rest = rest or stream.read(piece)

    while rest:
        yield inflate()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(pieces: Iterator[bytes]) -> dict:
    """Read one record from the inflated pieces of its member and check its length and digests."""
    held = bytearray()
    while (end := held.find(b"\r\n\r\n")) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise WarcError("record head isn't closed")
        held += piece
    if not held.startswith(b"WARC/"):
        raise WarcError("not a WARC record")
    fields = _fields(bytes(held[:end]))
    length = int(fields["content-length"])
    del held[:end + 4]
    for piece in pieces:
        held += piece
    if len(held) != length + 4 or held[length:] != b"\r\n\r\n":
        raise WarcError("content length doesn't match the record")
    block = bytes(memoryview(held)[:length])
    if fields["warc-block-digest"] != f"sha1:{digest(block)}":
        raise WarcError("block digest doesn't match")
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and fields["warc-payload-digest"] != f"sha1:{digest(payload)}":
        raise WarcError("payload digest doesn't match")
    refers_to = fields.get("x-refers-to-page-id")
    return {"page_id": int(fields["x-page-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
            "refers_to": int(refers_to) if refers_to else None, "payload_bytes": int(_fields(head)["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload": None if revisit else payload, "problem": None}


def first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, refers_to) of every page whose payload an earlier page has too.

    Only ids and digests are shuffled; each digest is first reduced to its
    smallest page_id inside the tasks.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.sha2(html, 256).alias("hash"), F.length(html).alias("bytes"))
    firsts = hashed.groupBy("hash").agg(F.min("page_id").alias("refers_to"))
    return (hashed.where(F.col("bytes") >= min_bytes).join(firsts, "hash").where("page_id <> refers_to")
            .select("page_id", "refers_to"))


def write_archives(pages: DataFrame, scratch: Scratch, min_bytes: int = MIN_REVISIT_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in the shared folder; returns their (path, records).

    Every attempt of a task writes files of its own, and the returned table
    lists only those of attempts that Spark accepted, so a lost executor leaves
    no gap and no double.  Null html is an empty payload.
    """
    folder = f"{scratch.folder}/archives"
    rows = (pages.select("page_id", "url", "html")
            .join(first_copies(pages, min_bytes), "page_id", "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, out, name, records = [], None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(encode_record(page_id, url, (html or "").encode(), refers_to))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in done],
                                         pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return scratch.save(rows.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives listed in ``archives`` (path), in archive order.

    A damaged record ends its archive: it appears as a row whose ``problem``
    says what is wrong, and nothing after it can be framed.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary()), ("problem", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    try:
                        for pieces in members(stream):
                            row = decode_record(pieces)
                            if not with_payload:
                                row["payload"] = None
                            rows.append(row)
                            held += len(row["payload"] or b"") + 200
                            if held > 1 << 22:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows, held = [], 0
                    except (WarcError, zlib.error, KeyError, ValueError) as error:
                        rows.append({"problem": f"{path}: {error}"})
                yield pa.RecordBatch.from_pylist(rows, schema)

    # One archive is read by one task; dealing them out by path uses all cores.
    n = max(1, min(archives.count(), archives.sparkSession.sparkContext.defaultParallelism * 4))
    return archives.select("path").repartition(n, "path").mapInArrow(read, RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back yields."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    archives = write_archives(pages, Scratch(spark, "warc"))
    return (read_archives(archives, with_payload=False)
            .select(F.when(F.col("problem").isNull(), F.col("page_id"))
                    .otherwise(F.raise_error("problem")).alias("page_id"),
                    "payload_bytes", "payload_digest", "record_type", "refers_to"))
