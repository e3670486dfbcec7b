"""Write and read WARC 1.1 archives through a chunk table, so no record is ever fully loaded into memory.

Each row of the chunk table has a ``record_id``, a zero-based ``chunk_no``, and at most ``chunk_bytes``
of the payload in ``data``. Chunk 0 also has the WARC ``headers`` and the ``http_head``; a record without
a payload has only that row. Both directions are streamed: the writer compresses each record's chunks
into one gzip member, and the reader emits chunks as it decompresses them, with a running digest.
"""

import base64
import gzip
import hashlib
import io
import sys
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    greatest,
    least,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordsync.operators.skew import skew_aware_join, get_shuffle_partitions
from recordsync.sources.storage import Folder, resolve_output_folder, stage

CHUNK_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
# A version line is only a few bytes long. This limit prevents a non-WARC file from being read as a single line.
_VERSION_BYTES = 1 << 10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_READ_CHUNKS_SCHEMA = """
    archive string, record_no long, record_id string, chunk_no int, headers map<string, string>, http_head binary,
    data binary, is_last boolean, bytes_so_far long, sha1_so_far string, digest_ok boolean
"""


def build_page_chunks(
    pages: DataFrame,
    revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response record, and the others become revisit records with no payload. A page with a null id is
    the response only if all its duplicates have null ids too. Null html becomes an empty payload, a null
    url becomes ``about:blank``, and spaces and control characters in urls are percent-encoded. Rows with
    the same id, url and html produce a single record.
    """
    url = coalesce("url", lit("about:blank"))
    payloads = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        when(url.rlike(r"[\x00-\x20\x7F]"), _escape_url(url))
        .otherwise(url)
        .alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).select(
        "*", sha1("payload").alias("digest"), octet_length("payload").alias("length")
    )
    payloads = payloads.withColumn("record_id", _record_id("page_id", "url", "digest"))

    candidates = payloads.where(col("length") >= revisit_bytes).select(
        "record_id", "page_id", "url", "digest"
    )
    candidates = stage(candidates, "payloads")
    response = F.max(struct("page_id", "record_id", "url")).alias("response")
    responses = (
        candidates.groupBy("digest")
        .agg(response, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    responses = stage(responses.drop("copies"), "responses")
    revisits = skew_aware_join(
        candidates, responses, ["digest"], ["record_id"], "inner"
    ).where("record_id <> response.record_id")
    revisits = stage(revisits.select("record_id", "response").distinct(), "revisits")

    is_revisit = col("response").isNotNull()
    stored_bytes = when(is_revisit, 0).otherwise(col("length"))
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "length",
    )
    date = lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("response.record_id"),
        "WARC-Refers-To-Target-URI": col("response.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(http_head) + stored_bytes).cast("string"),
    }
    headers = map_from_arrays(array(*map(lit, fields)), array(*fields.values()))
    last_chunk_no = greatest(ceil(stored_bytes / chunk_bytes) - 1, lit(0)).cast("int")
    data = substring(
        "payload",
        col("chunk_no") * chunk_bytes + 1,
        least(stored_bytes, lit(chunk_bytes)),
    )
    is_first = col("chunk_no") == 0
    return (
        payloads.join(revisits.hint("shuffle_hash"), "record_id", "left")
        .withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .select(
            "record_id",
            "chunk_no",
            when(is_first, headers).alias("headers"),
            when(is_first, http_head.cast("binary")).alias("http_head"),
            data.alias("data"),
        )
    )


def write_archives(
    chunks: DataFrame, folder: str | None = None, file_bytes: int = 256 << 20
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files to an empty folder, and return their URIs in ``archive``.

    Each file is renamed to its final name only once complete, and a retried task writes the same names.
    Chunks are deduplicated; a record whose chunks do not add up to its Content-Length raises an error.
    An empty table produces no files.
    """
    spark = chunks.sparkSession
    target = Folder(spark, resolve_output_folder(spark, folder, "archives"))
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    partitioned = chunks.select(
        "record_id", "chunk_no", "headers", "http_head", "data"
    ).repartition("record_id")
    write = partial(_write_partition, target.uri(), file_bytes)
    manifest = partitioned.sortWithinPartitions("record_id", "chunk_no").mapInArrow(
        write, "archive string, records long"
    )
    return stage(manifest, "archive-list")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files whose URIs are in ``archive`` into a chunk table, decompressing those ending in ``.gz``.

    Each chunk also has the payload's running ``bytes_so_far`` and ``sha1_so_far``. The final chunk (``is_last``)
    repeats the headers, and sets ``digest_ok`` if they declare a SHA-1 for a payload stored in the record.
    Header blocks are fully loaded into memory regardless of size. Truncated or non-WARC files raise an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(_READ_CHUNKS_SCHEMA))
    files = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return files.mapInArrow(
        partial(_read_files, chunk_bytes, schema), _READ_CHUNKS_SCHEMA
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with its payload's location, size and digest.

    Size and digest are computed from the bytes read; a revisit inherits them from the response it refers to.
    """
    records = chunks.where(
        "is_last AND headers['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-type'] AS record_type",
        "headers['warc-refers-to'] AS response_id",
        "record_id",
        "bytes_so_far AS payload_bytes",
        "sha1_so_far AS payload_digest",
        "digest_ok",
    )
    records = stage(records, "records")
    responses = records.where("record_type = 'response'")
    payloads = responses.selectExpr(
        "record_id AS response_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
        "digest_ok",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest", "digest_ok"
    )
    resolved_revisits = skew_aware_join(
        revisits, payloads, ["response_id"], ["record_id"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _escape_url(url: Column) -> Column:
    def escape(char: Column) -> Column:
        return when(
            char.rlike(r"[\x00-\x20\x7F]"), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    return array_join(transform(split(url, ""), escape), "")


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    records = groupby(_rows(batches), key=lambda chunk: chunk["record_id"])
    record = next(records, None)
    for file_no in count():
        if record is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}-{file_no:03d}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        num_records = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while record is not None and (
                not num_records or stream.tell() < file_bytes
            ):
                write_record(stream, record[1])
                record, num_records = next(records, None), num_records + 1
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "records": [num_records]}
        )


def write_record(stream: BinaryIO, chunks: Iterator[dict]) -> None:
    """Write one record as a single gzip member. Its chunks must be sorted by ``chunk_no``."""
    first_chunk = next(chunks)
    if first_chunk["chunk_no"] != 0:
        raise ValueError(f"Record {first_chunk['record_id']} lacks its first chunk")
    headers = [
        (name, value) for name, value in first_chunk["headers"] if value is not None
    ]
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    block = (first_chunk["http_head"] or b"") + first_chunk["data"]
    compressor = zlib.compressobj(1, wbits=31)
    stream.write(
        compressor.compress(f"WARC/1.1\r\n{header_lines}\r\n".encode() + block)
    )
    length, chunk_no = len(block), 0
    for chunk in chunks:
        if chunk["chunk_no"] > chunk_no:
            stream.write(compressor.compress(chunk["data"]))
            length = length + len(chunk["data"])
            chunk_no = chunk["chunk_no"]
    if [str(length)] != [
        value for name, value in headers if name.lower() == "content-length"
    ]:
        raise ValueError(
            f"The chunks of record {first_chunk['record_id']} do not add up to its Content-Length"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_files(
    chunk_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for uri in (row["archive"] for row in _rows(batches)):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if uri.endswith(".gz")
                else io.BufferedReader(raw)
            )
            for chunk in read_chunks(stream, chunk_bytes):
                buffer.append(chunk | {"archive": uri})
                buffer_bytes += len(chunk["data"]) + 1000
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in an uncompressed stream. Header names are lowercased."""
    for record_no in count():
        while (version := stream.readline(_VERSION_BYTES)).isspace():
            pass
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Record {record_no} does not start with a WARC version")
        headers = _parse_headers(_read_header_block(stream))
        if "content-length" not in headers:
            raise ValueError(
                f"Record {record_no} is cut short or has no Content-Length"
            )
        bytes_remaining = int(headers["content-length"])
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head = _read_header_block(stream, bytes_remaining) if is_http else b""
        bytes_remaining -= len(http_head)
        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in count():
            data = stream.read(min(bytes_remaining, chunk_bytes))
            if bytes_remaining and not data:
                raise ValueError(f"Record {record_no} is cut short")
            digest.update(data)
            bytes_remaining = bytes_remaining - len(data)
            bytes_read = bytes_read + len(data)
            yield {
                "record_no": record_no,
                "record_id": headers.get("warc-record-id"),
                "chunk_no": chunk_no,
                "headers": headers if chunk_no == 0 or not bytes_remaining else None,
                "http_head": http_head if chunk_no == 0 else None,
                "data": data,
                "is_last": not bytes_remaining,
                "bytes_so_far": bytes_read,
                "sha1_so_far": digest.hexdigest(),
                "digest_ok": (
                    None
                    if bytes_remaining
                    else _matches_digest(headers, digest.digest())
                ),
            }
            if not bytes_remaining:
                break


def _read_header_block(stream: BinaryIO, max_bytes: int = sys.maxsize) -> bytes:
    """Read lines of any length up to and including the first blank line, consuming at most ``max_bytes``."""
    lines = []
    while max_bytes and (line := stream.readline(max_bytes)):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def _matches_digest(headers: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1" or headers.get("warc-type") == "revisit":
        return None
    return expected_digest in (digest.hex(), base64.b32encode(digest).decode().lower())
