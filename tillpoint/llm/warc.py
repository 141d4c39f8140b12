"""Web pages as WARC 1.1 archives, written in shards that come out the same from every run.

Records are sorted by page id and rolled into files by compressed size.  Where a file ends follows from
the running total of compressed sizes over all pages, not from how Spark happens to partition them.
Headers and digests are made anew from the payload, every record is a gzip member of its own, and record
ids and dates do not depend on the clock.  A file is written under a temporary name and renamed when it is
whole; the manifest, a Parquet table of files with sizes and digests, commits the archive.

Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest id is stored;
the others become revisit records that refer to it.  A null payload is an empty one.  Rows that repeat an id
get a record each.  A page without an id is named and placed by its payload, is never referred to, and reads back
with a null id.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.inputs import read_table
from tillpoint.session import cut_lineage, scratch_path

FILE_BYTES = 1 << 30
#: Files of a small archive, so that several tasks can read it back.
LEAST_FILES = 32
LEAST_REVISIT = 1000
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip-compressed record.  A revisit keeps the HTTP header, with the payload's length, but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"{ID}{f'sha1:{digest}' if page_id is None else page_id}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
            "WARC-Date": date, "WARC-Target-URI": quote(url or name, safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": PROFILE}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archive(pages: DataFrame, folder: str, *, file_bytes: int = FILE_BYTES, least_files: int = 1,
                  least_revisit: int = LEAST_REVISIT, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) under ``folder`` and return the manifest.

    Files hold about ``file_bytes``, less where there would be fewer than ``least_files``.  The folder must
    be shared storage that both Spark and ``pyarrow.fs`` open.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # pages without an id are dealt out by their content, so that no file or task gets them all
    rows = rows.withColumn("place", F.coalesce("page_id", F.xxhash64("html", "url")))
    sizes = cut_lineage(rows.mapInArrow(_sizes, "page_id long, place long, bytes long, sha string, packed long"))
    stored = (sizes.where(F.col("bytes") >= least_revisit).groupBy("sha", "bytes")
              .agg(F.max("page_id").alias("target"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = (sizes.join(stored.repartition("sha", "target"), ["sha", "bytes"])
                .where("target is not null and not page_id <=> target").select("page_id", "place", "sha", "target"))
    ends = np.array(_file_ends(sizes, file_bytes, least_files), np.int64)

    @F.pandas_udf("int")
    def file_of(place: pd.Series) -> pd.Series:
        # the first file whose last page is not before this one
        return pd.Series(np.searchsorted(ends, place.to_numpy()))

    both = rows.select("page_id", "place", F.sha1("html").alias("sha"), "url", "html", F.lit(None).cast("long").alias("target")).unionByName(
        revisits.distinct(), allowMissingColumns=True).withColumn("file", file_of("place"))
    store = f"{folder.rstrip('/')}/data"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = arrow_fs.FileSystem.from_uri(store)
        files.create_dir(path, recursive=True)
        number, out, temporary, target = None, None, "", None
        n = size = 0
        digest = hashlib.sha256()

        def finish() -> pa.RecordBatch:
            out.close()
            name = f"pages-{number:06d}-{digest.hexdigest()[:16]}.warc.gz"
            files.move(temporary, f"{path}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "records": n, "bytes": size, "sha256": digest.hexdigest()}])

        for batch in batches:
            for file, page, sha, url, html, refers_to in zip(*(
                    batch.column(c).to_pylist() for c in ("file", "page_id", "sha", "url", "html", "target"))):
                if html is None:  # says that pages of this id and payload are revisits; comes before them
                    target = (page, sha, refers_to)
                    continue
                if file != number:
                    if out:
                        yield finish()
                    number, n, size, digest = file, 0, 0, hashlib.sha256()
                    temporary = f"{path}/.{uuid.uuid4().hex}.tmp"
                    out = files.open_output_stream(temporary)
                packed = member(page, url, html.encode(), target[2] if target and target[:2] == (page, sha) else None, date)
                out.write(packed)
                digest.update(packed)
                n, size = n + 1, size + len(packed)
        if out:
            yield finish()

    (both.repartition("file").sortWithinPartitions("file", "place", "page_id", "sha", F.col("html").asc_nulls_first(), "url")
     .mapInArrow(write, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder.rstrip('/')}/manifest"))
    return pages.sparkSession.read.parquet(f"{folder.rstrip('/')}/manifest")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payload length and digest, and the compressed length, which decides where files end."""
    for batch in batches:
        texts = [x.encode() for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("place"), pa.array([len(x) for x in texts], pa.int64()),
             pa.array([hashlib.sha1(x).hexdigest() for x in texts], pa.string()),
             pa.array([len(zlib.compress(x, 1)) for x in texts], pa.int64())], names=["page_id", "place", "bytes", "sha", "packed"])


def _file_ends(sizes: DataFrame, file_bytes: int, least_files: int) -> list[int]:
    """Last place of each file but the last.  One number per file reaches the driver.

    Running totals are taken within ranges of places that hold about as many pages each, then carried over the ranges.
    """
    total = sizes.agg(F.sum("packed")).first()[0]
    if total is None:
        return []
    each = min(file_bytes, -(-total // least_files))
    n = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # ranges; they have no part in the result
    ranged = cut_lineage(sizes.select("place", "packed").repartitionByRange(n, "place").withColumn("r", F.spark_partition_id()))
    ranges = ranged.groupBy("r").agg(F.sum("packed").alias("w"))
    before = ranges.select("r", (F.sum("w").over(Window.orderBy("r")) - F.col("w")).alias("before"))
    running = F.col("before") + F.sum("packed").over(Window.partitionBy("r").orderBy("place")) - 1
    files = ranged.join(F.broadcast(before), "r").select("place", F.floor(running / each).alias("f"))
    return sorted(r["last"] for r in files.groupBy("f").agg(F.max("place").alias("last")).collect())[:-1]


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the archives that ``manifest`` names, one task per file where the cluster allows.

    Digests of stored payloads are compared with their headers; a damaged record raises.
    """
    store = f"{folder.rstrip('/')}/data"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = arrow_fs.FileSystem.from_uri(store)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as source:
                    found = []
                    for record in _records(source):
                        found.append(_parsed(record, name))
                        if len(found) == 5000:
                            yield pa.RecordBatch.from_pylist(found, schema=SCHEMA)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, schema=SCHEMA)

    # a fixed number of partitions: the manifest is tiny, and Spark would hand all its files to one task
    return (manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())])


def _records(source: pa.NativeFile, at_once: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a file, one after another."""
    data = source.read(at_once)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                data = source.read(at_once)
                if not data:
                    raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data
        yield b"".join(parts)
        data = data or source.read(at_once)


def _parsed(record: bytes, name: str) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
    page = lambda field: int(m[1]) if (m := re.fullmatch(rf"<{ID}(-?\d+)>", fields.get(field, ""))) else None
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest.hex(), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: one row per record."""
    folder = scratch_path(spark, "warc")
    manifest = write_archive(read_table(spark, sf_dir, "pages"), folder, least_files=LEAST_FILES)
    return read_archive(manifest, folder)
