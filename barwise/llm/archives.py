"""WARC records in ZIP packages, written per partition and read back by byte ranges.

A package stores two members without compression: ``archive/data.warc.gz``, with every record a
gzip member of its own, and ``indexes/index.tsv``, with each record's offset and length. A reader
finds the members through the central directory (ZIP64 included) at the end of the file and then
fetches the ranges it wants; nothing is unpacked as a whole.

Packages go through pyarrow's file systems, so the folder can be on any store those reach.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
MIN_SHARED = 1000
RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Of the ZIP format: end of central directory, its ZIP64 locator and record, directory entry, local header.
END, LOCATOR, END64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
FULL32, FULL16 = 0xFFFFFFFF, 0xFFFF


class _Output:
    """What zipfile needs to write to a stream that cannot seek."""

    def __init__(self, stream) -> None:
        self.write, self.flush = stream.write, stream.flush


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzipped WARC record; a revisit has the headers of its response but no payload. A page without an id is named null."""
    page_id = "null" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {RESPONSE if refers_to is None else REVISIT}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 3, mtime=0)


def decode_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzipped record; names in lower case."""
    def headers(lines: bytes) -> dict[str, str]:
        pairs = (line.partition(": ") for line in lines.decode().split("\r\n")[1:])
        return {name.lower(): value for name, _, value in pairs}

    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def plan_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a page with a larger id repeats, one row per page_id and digest.

    Payloads are equal if their SHA-1 and size are; those under ``MIN_SHARED`` bytes never count.
    """
    html = F.coalesce("html", F.lit(""))
    small = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= MIN_SHARED)
    shared = small.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return small.join(shared, ["digest", "size"]).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and return the packages: (path, records).

    A task that runs again writes a package under a new name; only those that the returned rows
    name count, so cut the lineage of the result before use. A partition without rows writes none.
    """
    records = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    records = records.withColumn("digest", F.sha1("html")).join(plan_revisits(pages), ["page_id", "digest"], "left").drop("digest")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((f for f in frames if len(f)), None)
        if first is None:
            return
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with files.open_output_stream(f"{root}/{name}") as stream, zipfile.ZipFile(_Output(stream), "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as out:
                while first is not None:
                    ids, refers = ([None if x is pd.NA else int(x) for x in first[c].astype("Int64")] for c in ("page_id", "refers_to"))
                    for page_id, url, html, to in zip(ids, first["url"], first["html"], refers):
                        payload = html.encode()
                        data = encode_record(page_id, url, payload, hashlib.sha1(payload).hexdigest(), to)
                        out.write(data)
                        index.append(f"{page_id}\t{at}\t{len(data)}\n")
                        at += len(data)
                    first = next(frames, None)
            package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return records.mapInPandas(write, "path string, records long")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member of a ZIP file, from its central directory."""
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if FULL32 in (length, at) or count == FULL16:
        if tail[end - 20 : end - 16] != LOCATOR:
            raise ValueError("the ZIP64 locator is missing")
        (at64,) = struct.unpack_from("<Q", tail, end - 20 + 8)
        record = file.read_at(56, at64)
        if record[:4] != END64:
            raise ValueError("the ZIP64 end record is missing")
        count, length, at = struct.unpack_from("<QQQ", record, 32)
    directory, found, k = file.read_at(length, at), {}, 0
    for _ in range(count):
        if directory[k : k + 4] != ENTRY:
            raise ValueError("damaged central directory")
        (method,) = struct.unpack_from("<H", directory, k + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, k + 20)
        (local,) = struct.unpack_from("<I", directory, k + 42)
        name = directory[k + 46 : k + 46 + names].decode()
        extra, end = k + 46 + names, k + 46 + names + extras
        while extra + 4 <= end:
            kind, wide = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{wide // 8}Q", directory, extra + 4))
                full = next(values) if full == FULL32 else full
                packed = next(values) if packed == FULL32 else packed
                local = next(values) if local == FULL32 else local
            extra += 4 + wide
        if method == zipfile.ZIP_STORED:
            head = file.read_at(30, local)
            if head[:4] != LOCAL:
                raise ValueError("damaged local header")
            found[name] = (local + 30 + sum(struct.unpack_from("<HH", head, 26)), packed)
        k = end + comments
    return found


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages in ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    A response's size and digest are those of the payload as read, checked against its header; a
    revisit, which has no payload (null), states those of the payload that it refers to.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
    number = lambda urn: None if urn == "<urn:page:null>" else int(urn.strip("<>").rpartition(":")[2])

    def row(data: bytes) -> tuple:
        warc, http, payload = decode_record(data)
        kind, digest = warc["warc-type"], warc["warc-payload-digest"].rpartition(":")[2]
        if kind == RESPONSE and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {warc['warc-record-id']}")
        refers = number(warc["warc-refers-to"]) if kind == REVISIT else None
        size = len(payload) if kind == RESPONSE else int(http["content-length"])
        return (number(warc["warc-record-id"]), warc.get("warc-target-uri"), size, digest, kind, refers, payload if kind == RESPONSE else None)

    names = [part.split()[0] for part in schema.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for f in frames for p in f["path"]):
            files, name = pafs.FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                found = members(file, file.size())
                start, _ = found[RECORDS]
                at, size = found[INDEX]
                rows, held = [], 0
                for line in file.read_at(size, at).decode().splitlines():
                    _, offset, length = line.split("\t")
                    rows.append(row(file.read_at(int(length), start + int(offset))))
                    held += rows[-1][2]
                    if held > 16 << 20 or len(rows) >= 2000:
                        yield frame(rows)
                        rows, held = [], 0
                if rows:
                    yield frame(rows)

    # a stated number of partitions, since the short list of paths would be merged into one
    return packages.select("path").repartition(max(1, packages.count())).mapInPandas(read, schema)
