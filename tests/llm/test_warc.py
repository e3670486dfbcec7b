import base64
import gzip
import hashlib
import io
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from recordsync.llm import warc
from tests.helpers import collect_multiset, collect_dicts, make_df, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics WARC record delimiters and headers.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
ROWS = [
    *((n, f"https://example.org/{n}", WARC_LIKE_PAYLOAD) for n in range(40)),
    (None, "https://example.org/no-id", WARC_LIKE_PAYLOAD),
    *((n, "https://example.org/a b\r\nWARC-Type: x", "x" * 999) for n in (50, 51)),
    *((n, None, "y" * 1000) for n in (52, 53, 53)),
    (54, "", None),
    (55, "https://example.org/é", ""),
    (56, "https://example.org/long", "".join(map(str, range(200_000)))),
]


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_pages_round_trip_through_chunked_archives(spark, tmp_path, nothing_is_small):
    pages_df = (
        make_df(spark, ROWS, PAGES_SCHEMA)
        .repartition(3)
        .withColumns({"digest": lit(1), "record_id": lit(2)})
    )
    archives_df = warc.write_archives(
        warc.build_page_chunks(pages_df, chunk_bytes=500),
        f"{tmp_path}/out",
        file_bytes=5000,
    )
    chunks_df = warc.read_archives(archives_df, chunk_bytes=700)
    refers_to = dict.fromkeys([*range(39), None], 39) | {52: 53}
    assert collect_multiset(
        warc.archived_pages(chunks_df),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "digest_ok",
    ) == {
        (n, len((html or "").encode()), sha1(html), refers_to.get(n), True): 1
        for n, _, html in ROWS
    }

    payloads = set()
    for _, record_chunks in groupby(
        collect_dicts(chunks_df.orderBy("record_id", "chunk_no")),
        lambda row: row["record_id"],
    ):
        payload = b""
        for chunk in record_chunks:
            payload += chunk["data"]
            assert len(chunk["data"]) <= 700 and chunk["bytes_so_far"] == len(payload)
            assert (
                chunk["chunk_no"] % 100
                or chunk["sha1_so_far"] == hashlib.sha1(payload).hexdigest()
            )
        payloads.add(payload.decode())
    assert payloads == {html or "" for _, _, html in ROWS}

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    assert (
        archive_bytes.count(WARC_LIKE_PAYLOAD.encode()) == 1
        and b"WARC-Target-URI: https://example.org/a%20b%0D%0AWARC" in archive_bytes
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, f"{tmp_path}/out")


def record(payload: bytes, digest: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest:\r\n sha1:{base64.b32encode(digest).decode()}"
    return (
        f"{header}\r\ncontent-length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_reads_uncompressed_third_party_archives_and_verifies_digests(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        record(b"abc", hashlib.sha1(b"abc").digest()) + record(b"abd", bytes(20))
    )
    chunks_df = warc.read_archives(
        make_df(spark, [((tmp_path / "other.warc").as_uri(),)], "archive string"), 2
    )
    assert collect_tuples(chunks_df, "data", "digest_ok") == [
        (b"ab", None),
        (b"c", True),
        (b"ab", None),
        (b"d", False),
    ]


@pytest.mark.parametrize(
    "damaged", [record(b"abcdef", bytes(20))[:-7], b"HTTP/1.1 200 OK\r\n"]
)
def test_read_chunks_rejects_corrupt_archives(damaged):
    with pytest.raises(ValueError):
        list(warc.read_chunks(io.BytesIO(damaged), 4))


def test_write_record_raises_on_missing_chunk():
    first_chunk = {
        "record_id": "r",
        "chunk_no": 0,
        "headers": [("Content-Length", "6")],
        "http_head": None,
        "data": b"ab",
    }
    with pytest.raises(ValueError, match="do not add up"):
        warc.write_record(
            io.BytesIO(), iter([first_chunk, {"chunk_no": 2, "data": b"ef"}])
        )


def test_empty_input_produces_no_archives(spark):
    archives_df = warc.write_archives(
        warc.build_page_chunks(make_df(spark, [], PAGES_SCHEMA))
    )
    assert (
        collect_tuples(warc.archived_pages(warc.read_archives(archives_df)))
        == collect_tuples(archives_df)
        == []
    )


def test_long_headers_are_not_truncated(spark):
    url = "https://example.org/" + "u" * 2_000_000
    archives_df = warc.write_archives(
        warc.build_page_chunks(make_df(spark, [(1, url, "abc")], PAGES_SCHEMA))
    )
    assert collect_tuples(
        warc.archived_pages(warc.read_archives(archives_df)), "url", "payload_bytes"
    ) == [(url, 3)]

    http_head = b"HTTP/1.1 200 OK\r\nX-Long: " + b"x" * 2_000_000 + b"\r\n\r\n"
    record_bytes = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%sabc"
        % (len(http_head) + 3, http_head)
    )
    (chunk,) = warc.read_chunks(io.BytesIO(record_bytes), 9)
    assert (chunk["http_head"], chunk["data"]) == (http_head, b"abc")
