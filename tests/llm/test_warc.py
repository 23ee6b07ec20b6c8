import hashlib
import random
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tapehouse.llm import queries, warc
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    random_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, collect_tuples

CAPTURED_AT = datetime(2025, 3, 7, 12, tzinfo=UTC)


def write(spark, output_dir, rows, **options):
    return warc.write_archives(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)),
        str(output_dir),
        CAPTURED_AT,
        **options,
    )


def reference_records(rows):
    for page_id, _, page in rows:
        payload = (page or "").encode()
        original_id = max(
            (row[0] for row in rows if row[2] == page and row[0] is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 1000 and page_id != original_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    pages = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ] * 3
    rows = [(n, f"https://example.org/é/{n}", page) for n, page in enumerate(pages)]
    rows += [
        rows[9],
        rows[33],
        (None, None, "é" * 500),
        (None, "", "y" * 1000),
        (90, "a\r\nWARC-Type: revisit", "z"),
    ]
    write(spark, tmp_path, rows)
    records = warc.read_archives(spark, str(tmp_path))
    assert_rows_equal(
        warc.resolve_revisits(records).drop("url"), reference_records(rows)
    )
    assert_rows_equal(
        records.select("page_id", "url", "payload"),
        [
            (
                page_id,
                url and url.replace("\r\n", "%0D%0A"),
                (page or "").encode() if record_type == "response" else b"",
            )
            for (page_id, url, page), (*_, record_type, _) in zip(
                rows, reference_records(rows)
            )
        ],
    )


def test_files_start_with_zstd_dictionary_and_store_one_frame_per_record(
    spark, tmp_path
):
    rng = random.Random(0)
    pages = {
        n: f"<html><head><title>Site</title></head><body>{random_prose(rng, 50)}</body></html>"
        for n in range(300)
    }
    index = collect_tuples(
        write(
            spark,
            tmp_path,
            [(n, f"https://example.org/{n}", page) for n, page in pages.items()],
        )
    )
    assert sorted(entry[0] for entry in index) == list(pages)
    for page_id, file_name, offset, length in index[::20]:
        content = (tmp_path / file_name).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            content[8 : 8 + dict_size], zstandard.DICT_TYPE_FULLDICT
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            content[offset : offset + length]
        )
        assert length < 0.8 * len(zstandard.compress(record))
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-03-07T12:00:00Z" in header
        )
        assert re.search(rb"WARC-Record-ID: <urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", header)
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"</html>\r\n\r\n")
        assert (
            warc.read_record(f"file:{tmp_path / file_name}", offset, length)["payload"]
            == pages[page_id].encode()
        )


def test_files_roll_over_and_truncation_is_detected(spark, tmp_path):
    write(spark, tmp_path, [(n, "u", "page") for n in range(12)], file_bytes=1)
    files = sorted(tmp_path.glob("*.warc.zst"))
    assert len(files) == warc.read_archives(spark, str(tmp_path)).count() == 12
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, [])
    files[0].write_bytes(files[0].read_bytes()[:-12])
    with pytest.raises(Exception, match="does not hold the records"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write(spark, tmp_path, [])
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).count() == 0


def test_round_trip_query_matches_reference_on_sample_pages(spark, data_dir):
    pages = stored(data_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.warc_round_trip(spark, data_dir), reference_records(pages)
    )
