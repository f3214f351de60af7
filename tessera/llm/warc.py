"""WARC archives compressed with a shared Zstandard dictionary.

A dictionary is trained on a bounded sample of the payloads.  Each archive starts with a
skippable frame that holds it, and every record is a Zstandard frame of its own, so a reader
can start at any record.  Of pages with equal payloads the one with the smallest ``page_id`` is
archived in full; the others become revisit records that name it and carry the HTTP header,
content length included, but no payload.  Payloads under ``REVISIT_BYTES`` are always archived
in full.

NULL payloads count as empty, NULL urls are left out of the record, and a page without an id
is archived in full.  Repeated rows of one page are all archived alike.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared_files import open_folder
from tessera.session import cut_lineage

REVISIT_BYTES = 100
#: The skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on at most so many records, each with at most so many characters of payload.
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 16 << 10
LEVEL = 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary for the records of ``pages``; empty if they are too few or too short to train one.

    Of a long page a piece is taken that may lie anywhere in it.
    """
    share = min(1.0, SAMPLE_PAGES / max(pages.count(), 1))
    start = 1 + F.pmod(F.xxhash64("url", "page_id"), F.greatest(F.char_length("html") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    sample = pages.where("html is not null").sample(share, seed=3).limit(SAMPLE_PAGES).select(
        "page_id", "url", F.substring("html", start, F.lit(SAMPLE_CHARS)))
    pieces = ((page, url, piece.encode()) for page, url, piece in sample.collect())
    records = [record(page, url, piece, hashlib.sha256(piece).hexdigest(), None, date) for page, url, piece in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: int | str | None, url: str | None, payload: bytes, digest: str, first: int | str | None, date: str) -> bytes:
    """One WARC/1.1 record: a response, or a revisit of page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if first is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{first}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns (archive, n_records).

    Tasks write under names of their own and only archives of tasks that ended are listed.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digest = F.unhex(F.sha2(payload, 256))
    alike = cut_lineage(pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(digest.alias("_digest")).agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = pages.select("page_id", "url", payload.alias("html"), digest.alias("_digest")).join(alike, "_digest", "left").select(
        # As text: pandas would round large ids in a column with NULLs.
        F.col("page_id").cast("string").alias("page_id"), "url", "html",
        F.when(F.col("page_id") != F.col("_first"), F.col("_first")).cast("string").alias("first"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    trained = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages, date))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = zstandard.ZstdCompressionDict(trained.value)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=words)
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.zst", 0
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(trained.value)) + trained.value)
            for frame in frames:
                for page, url, html, first in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                    body = html.encode()
                    out.write(packer.compress(record(page, url, body, hashlib.sha256(body).hexdigest(), first, date)))
                    n += 1
        if n:
            yield pd.DataFrame({"archive": [name], "n_records": [n]})

    return cut_lineage(marked.mapInPandas(write, "archive string, n_records bigint"))


def records(stream) -> Iterator[bytes]:
    """The records of an archive, read frame by frame from a binary stream."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    data = stream.read(1 << 20)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data or stream.read(1 << 20)
        yield b"".join(parts)


def parse(raw: bytes) -> dict:
    """The fields of one record that tell what was archived, payload included."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, first = (fields.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": fields["WARC-Payload-Digest"][7:],
        "refers_to": int(first) if first else None, "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    A response whose payload doesn't match its digest stops the job.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for frame in frames:
            for name in frame["archive"]:
                with system.open_input_stream(f"{path}/{name}") as stream:
                    rows, size = [], 0
                    for raw in records(stream):
                        row = parse(raw)
                        if row["payload"] is not None and hashlib.sha256(row["payload"]).hexdigest() != row["payload_digest"]:
                            raise ValueError(f"{name}: the payload of page {row['page_id']} is damaged")
                        rows.append(row)
                        size += len(raw)
                        if size > 16 << 20:
                            yield _frame(rows)
                            rows, size = [], 0
                    if rows:
                        yield _frame(rows)

    spread = archives.select("archive").repartitionByRange(max(archives.count(), 1), "archive")
    return spread.mapInPandas(read, "page_id bigint, url string, record_type string, payload_bytes bigint,"
                                    " payload_digest string, refers_to bigint, payload binary")


def _frame(rows: list[dict]) -> pd.DataFrame:
    exact = {name: pd.array([r[name] for r in rows], dtype="Int64") for name in ("page_id", "refers_to")}
    return pd.DataFrame(rows).assign(**exact)
