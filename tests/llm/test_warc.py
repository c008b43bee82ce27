"""Test WARC archives using index lookups and a sequential pure-Python reader. All pages are synthetic."""

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from airloom.llm import warc
from airloom.llm.capture_index import CaptureIndex, surt_key
from airloom.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

NOON = datetime(2026, 4, 1, 12)
COPIED, SMALL = "é" * 50, "x" * 99
PAGES = [
    (5, "https://example.com/a", COPIED),
    (2, "https://example.org/b", COPIED),
    (2, "https://example.org/b", COPIED),
    (None, "https://example.org/no-id", COPIED),
    (3, "https://example.com/a", SMALL),
    (4, None, SMALL),
    (6, "", None),
    (7, "http://example.com/line\r\nWARC-Type: x y\u2028", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://example.com/" + "long" * 500, generate_text(1, 700_000)),
]


def read_reference_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                records.append((headers, archive.read(int(headers["Content-Length"]))))
                assert version == b"WARC/1.1\r\n" and archive.read(4) == b"\r\n\r\n"
    return records


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    archive_dir = tmp_path / "odd name 100%"
    pages = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], PAGES), "digest", "payload", "record"
    )
    index = CaptureIndex(spark, str(archive_dir / "index"))
    index.build(
        warc.write_archives(pages.repartition(2), str(archive_dir), NOON), block_lines=2
    )
    records = warc.read_records(index.captures_of(pages), str(archive_dir))
    revisits = {5: ("revisit", 2), None: ("revisit", 2)}
    expected = [
        (page_id, *revisits.get(page_id, ("response", None)), (html or "").encode())
        for page_id, _, html in PAGES
    ]
    assert_same_rows(records.drop("url"), expected)

    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in read_reference_records(archive_dir)
    }
    assert [headers["WARC-Type"] for headers, _ in records_by_id.values()].count(
        "revisit"
    ) == 2
    for headers, block in records_by_id.values():
        if headers["WARC-Type"] == "revisit":
            assert block.endswith(b"\r\n\r\n")
            payload = records_by_id[headers["WARC-Refers-To"]][1].partition(
                b"\r\n\r\n"
            )[2]
            assert (
                headers["WARC-Payload-Digest"]
                == f"sha256:{hashlib.sha256(payload).hexdigest()}"
            )


def test_surt_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://Blog.example.com/Post?b=2&a=1#top": "com,example,blog)/post?a=1&b=2",
        "http://me@www.example.com:80": "com,example)/",
        "http://example.com:8080/x?": "com,example):8080/x",
        "about:blank": ")about:blank",
    }
    urls = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls.withColumn("key", surt_key(col("url"))).collect()) == expected_keys


def test_index_lookup_reads_all_matching_blocks_and_skips_others(spark, tmp_path):
    def make_url(page_id: int) -> str:
        hosts = ["a.example.com", "example.net", "m.example.net", "example-2.net"]
        return (
            "http://example.org/hot"
            if page_id % 3 == 0
            else f"http://{hosts[page_id % 4]}/{page_id}"
        )

    def collect_page_ids(captures) -> list[int]:
        return sorted(capture.page_id for capture in captures.collect())

    index = CaptureIndex(spark, str(tmp_path))
    index.build(
        make_df(
            spark,
            warc.CAPTURE_SCHEMA,
            [(page_id, make_url(page_id)) for page_id in range(900)],
        ),
        block_lines=7,
    )
    first_file = min(tmp_path.glob("*.cdxj.gz"))
    # Corrupt the first block, which contains only example.com keys.
    first_file.write_bytes(b"damaged" + first_file.read_bytes()[7:])

    lookup_urls = make_df(
        spark,
        "url string",
        [
            (make_url(0),),
            (make_url(0) + "#again",),
            (make_url(1),),
            ("http://example.net/absent",),
        ],
    )
    assert collect_page_ids(index.captures_of(lookup_urls)) == sorted(
        [1, *range(0, 900, 3)]
    )
    domains = make_df(spark, "domain string", [("Example.net",), (None,)])
    assert collect_page_ids(index.captures_under(domains)) == [
        page_id for page_id in range(900) if page_id % 3 and page_id % 4 in (1, 2)
    ]


def test_corrupt_record_error_names_the_archive(spark, tmp_path):
    captures = warc.write_archives(
        make_df(spark, SCHEMAS["pages"], PAGES[:1]), str(tmp_path), NOON
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    # Overwrite the record's gzip checksum.
    archive.write_bytes(archive.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match=f"{archive.name} is damaged"):
        warc.read_records(captures, str(tmp_path)).collect()
