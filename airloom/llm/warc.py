"""Write web pages to WARC 1.1 archives and read individual records back by byte range.

Each record is a separate gzip member. Payloads are deduplicated: a duplicate is written as a ``revisit`` record
that references the ``response`` holding the payload. A *capture* is an index row with a record's location.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.llm.batches import slice_batches
from airloom.llm.columns import sanitize_text
from airloom.llm.task_files import RangeReader, create_task_file
from airloom.session import get_partition_count
from airloom.sources.folder import Folder
from airloom.sources.scratch import materialize

MIN_REVISIT_BYTES = 100

_RANGE_TYPE = "struct<file string, offset long, length long>"
# For a revisit, ``original`` is the location of the record that holds its payload.
CAPTURE_SCHEMA = (
    f"page_id long, url string, record {_RANGE_TYPE}, original {_RANGE_TYPE}"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_BATCH_BYTES = 4 << 20
_OFFSET_BUCKET_BITS = 20


def target_uri(url_col: str = "url") -> Column:
    """Normalize a URL for archiving: strip control characters, escape spaces and default to ``about:blank``."""
    cleaned = replace(
        regexp_replace(sanitize_text(url_col), r"\p{Cntrl}", ""), lit(" "), lit("%20")
    )
    return coalesce(nullif(cleaned, lit("")), lit("about:blank"))


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row, one file per task, and return the captures.

    The payload is the full UTF-8 HTML, with null treated as empty. Among identical payloads of at least
    ``min_revisit_bytes``, rows with the lowest ID (nulls last) become responses and the rest become revisits.
    Other columns are ignored, and empty input writes no files. ``captured_at`` is in UTC, and ``level`` is the
    gzip compression level.
    """
    folder = Folder(pages_df.sparkSession, folder).uri
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    records_df = pages_df.select(
        col("page_id").cast("long"),
        target_uri().alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": F.length("payload")})
    originals_df = materialize(
        records_df.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(struct(isnull("page_id"), "page_id", "url")).alias("first"),
        )
        .where((col("copies") > 1) & col("first.page_id").isNotNull())
        .selectExpr("digest", "first.page_id AS refers_to", "first.url AS original_url")
    )
    # The lookup lists only duplicated payloads, so Spark can often broadcast it. Otherwise AQE handles skewed digests.
    deduplicated_df = (
        records_df.join(originals_df, "digest", "left")
        .withColumn(
            "is_original",
            (col("page_id") == col("refers_to")) & (col("url") == col("original_url")),
        )
        .withColumn("refers_to", nullif("refers_to", "page_id"))
        .withColumn("payload", when(isnull("refers_to"), col("payload")))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "payload")
        if (first_batch := next(slices, None)) is None:
            return
        name, archive = create_task_file(folder, ".warc.gz")
        with archive:
            archive.write(
                zlib.compress(_build_warcinfo_record(name, date), level, _GZIP_WBITS)
            )
            for batch in chain([first_batch], slices):
                ranges = []
                for page in batch.to_pylist():
                    member = zlib.compress(
                        _build_page_record(page, date), level, _GZIP_WBITS
                    )
                    ranges.append(
                        {"file": name, "offset": archive.tell(), "length": len(member)}
                    )
                    archive.write(member)
                metadata = batch.select(
                    ["page_id", "url", "digest", "refers_to", "is_original"]
                )
                yield metadata.append_column("record", pa.array(ranges, range_type))

    range_type = (
        to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA)).field("record").type
    )
    schema = f"page_id long, url string, digest string, refers_to long, is_original boolean, record {_RANGE_TYPE}"
    written_df = materialize(deduplicated_df.mapInArrow(write_partition, schema))
    ranges_df = materialize(
        written_df.where("is_original")
        .groupBy("digest")
        .agg(F.min("record").alias("original"))
    )
    original = when(isnotnull("refers_to"), col("original"))
    return written_df.join(ranges_df, "digest", "left").select(
        "page_id", "url", "record", original.alias("original")
    )


def read_records(captures_df: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record: ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``.

    All values come from the archives, and revisits resolve to the payload of the original response. A corrupt
    record fails the job with an error giving its file and offset.
    """
    spark = captures_df.sparkSession
    folder = Folder(spark, folder).uri
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, batch_bytes = RangeReader(), [], 0
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows.append(_read_page(reader, folder, **capture))
            batch_bytes += len(rows[-1]["payload"]) + capture["record"]["length"]
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Partition by file and offset bucket so adjacent records are read sequentially and large files span many tasks.
    partition_cols = [
        col("record.file"),
        shiftright("record.offset", _OFFSET_BUCKET_BITS),
    ]
    ranges_df = captures_df.select("record", "original").repartition(
        get_partition_count(spark), *partition_cols
    )
    return ranges_df.sortWithinPartitions("record.file", "record.offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _build_record(
    warc_type: str, record_id: str, date: str, fields: dict[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        _record_id(name),
        date,
        fields,
        b"software: airloom\r\nformat: WARC File Format 1.1\r\n",
    )


def _build_page_record(page: dict, date: str) -> bytes:
    record_id = _record_id(page["page_id"], page["url"], page["digest"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    fields = {
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        return _build_record(
            "response", record_id, date, fields, http_header + page["payload"]
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            page["refers_to"], page["original_url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": page["original_url"],
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["refers_to"],
    }
    return _build_record("revisit", record_id, date, fields, http_header)


def _read_page(
    reader: RangeReader, folder: str, record: dict, original: dict | None
) -> dict:
    fields, payload = _read_record(reader, folder, **record)
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": _read_record(reader, folder, **original)[1] if original else payload,
    }


def _read_record(
    reader: RangeReader, folder: str, file: str, offset: int, length: int
) -> tuple[dict, bytes]:
    """Return a record's WARC header fields and HTTP body."""
    try:
        member = zlib.decompress(
            reader.read(f"{folder}/{file}", offset, length), _GZIP_WBITS
        )
    except zlib.error as error:
        raise ValueError(
            f"the record at byte {offset} of {folder}/{file} is damaged"
        ) from error
    header, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
