"""Web archives compressed with a dictionary of their own.

Each page becomes one WARC record, compressed by itself so that it can be read alone.  A Zstandard
dictionary built from sample pages makes up for what small records can't learn; it leads each archive
in a skippable frame, so an archive is readable without any other file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks the frame with the dictionary, and an empty frame that may stand between records.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
BETWEEN = "P*M\x18\0\0\0\0"
#: At most so many pages, and so many bytes of each, go into the dictionary.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16_384, 65_536

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for texts like the samples; too few of them serve as they are."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but says how long it was."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http if refers_to is not None else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(df: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row to archives in a new folder ``path``, one archive per task.

    Null pages have an empty payload.  Of rows with equal payloads of at least ``least`` bytes, that
    with the greatest key holds the payload and the others refer to it.
    """
    pages = df.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    total = max(1, pages.count())
    drawn = pages.filter(chance < F.lit(max(1, 2 * SAMPLE_PAGES * (1 << 20) // total))).select(F.substring("payload", 1, SAMPLE_BYTES).alias("s"))
    content = dictionary([bytes(r["s"]) for r in drawn.limit(SAMPLE_PAGES).collect()])

    hashed = pages.withColumn("sha", F.sha1("payload"))
    first = hashed.filter(F.length("payload") >= least).groupBy("sha").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    linked = hashed.join(first.select("sha", "first"), "sha", "left")
    rows = linked.select("id", "url", "payload", "sha", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_prepared(content))
        lead = [DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content]
        for batch in batches:
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["sha"])).decode()
                lead.append(packer.compress(record(row["id"], row["url"], row["payload"], digest, row["refers_to"], date)))
            yield pa.record_batch([pa.array(lead, pa.binary())], ["value"])
            lead = []

    # Spark's text writer writes bytes as they are, on any file system, and only whole files of tasks that ended well.
    written = rows.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", BETWEEN).text(path)


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, in order, by the dictionary that leads it."""
    unpacker, at, step = zstandard.ZstdDecompressor(), 0, 1 << 16
    while at < len(data):
        magic, size = data[at : at + 4], int.from_bytes(data[at + 4 : at + 8], "little")
        if magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == 5:
            if magic == DICTIONARY_MAGIC and size:
                unpacker = zstandard.ZstdDecompressor(dict_data=_prepared(data[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        one, parts = unpacker.decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            fed = data[at : at + step]
            parts.append(one.decompress(fed))
            at += len(fed) - len(one.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``, ``payload_bytes``, ``payload_digest``.

    A revisit has a null payload; its length and digest are those of the page it refers to.  A
    payload that doesn't match its digest is an error.
    """
    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )

    def parse(data: bytes) -> dict:
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
        http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        digest, original = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
        if original is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        page = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">"))
        return {
            "page_id": page(fields["WARC-Record-ID"]),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": None if original is None else page(original),
            "payload": payload if original is None else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for found in frames(data.as_py()):
                    rows.append(parse(found))
                    size += len(found)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
