"""A two-level index that maps URLs to record locations in WARC archives.

Captures are sorted by SURT key, which reverses the host so that a domain and its subdomains are contiguous. The
lower level stores CDXJ lines in blocks, one gzip member per block. The upper level is a sparse index of the first
and last key of each block. A lookup binary-searches the block index, fetches only the candidate blocks with range
reads, and then binary-searches those blocks.

Both levels are range-partitioned into shards, and each task loads only the block indexes that cover its keys.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    when,
)

from airloom.llm.columns import let
from airloom.llm.task_files import RangeReader, create_task_file
from airloom.llm.warc import CAPTURE_SCHEMA, target_uri
from airloom.session import get_partition_count
from airloom.sources.folder import Folder
from airloom.sources.published import PublishedTable

# Together these limit the size of the shard list, which is broadcast on every lookup.
_MAX_SHARDS = 16_384
_MAX_KEY_CHARS = 256

_SHARD_LINES = 2_000_000
_BATCH_ROWS = 4096
# Regex groups: host, path (prefixed by any non-default port) and query string.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*+://(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)(?::(?:80|443)(?![0-9]))?)?"
    r"([^?#]*+)\??([^#]*+)"
)
# A key range and the location of its gzip member: either a data block or the block index at the end of a shard file.
_ENTRY_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


def surt_key(url: Column) -> Column:
    """``com,example,blog)/post?a=1&b=2`` for ``https://Blog.example.com/post?b=2&a=1#top``.

    Scheme, login, ``www.``, default port, fragment, case and the order of parameters make no difference. A
    very long key ends in a digest of the whole.
    """

    def build_key(lowercase_url: Column) -> Column:
        host, path, query = (
            regexp_extract(lowercase_url, _URL_PATTERN, group) for group in (1, 2, 3)
        )
        reversed_host = array_join(reverse(split(host, r"\.")), ",")
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        base_key = concat(
            reversed_host, lit(")"), coalesce(_null_if_empty(path), lit("/"))
        )
        return concat_ws("?", base_key, _null_if_empty(sorted_query))

    def truncate_key(full_key: Column) -> Column:
        truncated = concat(substring(full_key, 1, _MAX_KEY_CHARS - 32), md5(full_key))
        return when(F.length(full_key) < _MAX_KEY_CHARS, full_key).otherwise(truncated)

    return let(let(lower(url), build_key), truncate_key)


def _null_if_empty(text: Column) -> Column:
    return let(text, lambda value: when(value != "", value))


class CaptureIndex:
    """A capture index stored in a folder. Lookups return captures in the schema ``warc.read_records`` expects."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location).uri
        self._shards = PublishedTable(spark, f"{self._folder}/shards", _ENTRY_SCHEMA)

    def build(self, captures: DataFrame, block_lines: int = 1024) -> None:
        """Index ``captures``, replacing any existing index. The new index becomes visible only once complete."""
        folder = self._folder
        required_shards = -(-captures.count() // _SHARD_LINES)
        n_shards = min(
            max(required_shards, self._spark.sparkContext.defaultParallelism),
            _MAX_SHARDS,
        )
        content = to_json(struct("page_id", "url", "record", "original"))
        # Sort on the full line so that one URL can span many shards. All key characters sort after the space delimiter.
        lines = captures.select(
            concat_ws(" ", surt_key(col("url")), content).alias("line")
        )

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _write_shard(
                (line for (line,) in _batches_to_tuples(batches)), folder, block_lines
            )

        sorted_lines = lines.repartitionByRange(n_shards, "line").sortWithinPartitions(
            "line"
        )
        self._shards.replace(sorted_lines.mapInArrow(write_shard, _ENTRY_SCHEMA))

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Look up captures by the SURT key of each ``url``, once per key. A null matches pages archived with no URL."""
        keys = urls.select(surt_key(target_uri()).alias("low")).distinct()
        return self._search(keys.withColumn("high", concat("low", lit("!"))))

    def captures_under(self, domains: DataFrame) -> DataFrame:
        """Return the captures for each distinct, non-null ``domain``, including its subdomains."""
        host = regexp_replace(lower("domain"), r"^www\.", "")
        sites = (
            domains.select(array_join(reverse(split(host, r"\.")), ",").alias("site"))
            .dropna()
            .distinct()
        )
        # In a key, the reversed host is followed by ")" or ",". Both sort before "-", the exclusive upper bound.
        return self._search(
            sites.selectExpr("site || ')' AS low", "site || '-' AS high")
        )

    def _search(self, ranges: DataFrame) -> DataFrame:
        """Return the captures whose keys fall in each half-open range ``[low, high)``."""
        folder = self._folder
        n_partitions = get_partition_count(self._spark)
        shards = self._spark.sparkContext.broadcast(
            sorted(map(tuple, self._shards.read().collect()))
        )

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = _find_blocks(_batches_to_tuples(batches), shards.value, folder)
            yield from _tuples_to_batches(
                blocks, ["file", "offset", "length", "low", "high"]
            )

        def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _tuples_to_batches(
                _find_lines(_batches_to_tuples(batches), folder), ["content"]
            )

        # Repartition by block so that each block is read once and a key spanning many blocks is spread across tasks.
        return (
            ranges.repartitionByRange(n_partitions, "low")
            .sortWithinPartitions("low")
            .mapInArrow(
                find_blocks,
                "file string, offset long, length long, low string, high string",
            )
            .repartition(n_partitions, "file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(find_lines, "content string")
            .select(inline(array(from_json("content", CAPTURE_SCHEMA))))
        )


def _write_shard(
    lines: Iterator[str], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    blocks = _chunked(lines, block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    file_name, shard = create_task_file(folder, ".cdxj.gz")

    def write_member(member_lines: list[str], first_key: str, last_key: str) -> tuple:
        offset = shard.tell()
        shard.write(
            gzip.compress(
                "".join(f"{line}\n" for line in member_lines).encode(), 6, mtime=0
            )
        )
        return first_key, last_key, file_name, offset, shard.tell() - offset

    with shard:
        block_index = [
            write_member(block, _parse_line_key(block[0]), _parse_line_key(block[-1]))
            for block in chain([first_block], blocks)
        ]
        shard_entry = write_member(
            [json.dumps(entry) for entry in block_index],
            block_index[0][0],
            block_index[-1][1],
        )
    yield from _tuples_to_batches(
        iter([shard_entry]), ["first_key", "last_key", "file", "offset", "length"]
    )


def _find_blocks(
    ranges: Iterator[tuple], shards: list[tuple], folder: str
) -> Iterator[tuple]:
    reader = RangeReader()

    @lru_cache(4)
    def load_block_index(*location) -> list[list]:
        return [json.loads(line) for line in _read_lines(reader, folder, *location)]

    for low, high in ranges:
        for shard in _find_overlapping(shards, low, high):
            for block in _find_overlapping(load_block_index(*shard[2:]), low, high):
                yield *block[2:], low, high


def _find_lines(requests: Iterator[tuple], folder: str) -> Iterator[tuple[str]]:
    reader = RangeReader()
    for location, block_requests in groupby(requests, key=itemgetter(0, 1, 2)):
        lines = _read_lines(reader, folder, *location)
        for *_, low, high in block_requests:
            for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]:
                yield (line.partition(" ")[2],)


def _find_overlapping(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _read_lines(
    reader: RangeReader, folder: str, file: str, offset: int, length: int
) -> list[str]:
    return (
        gzip.decompress(reader.read(f"{folder}/{file}", offset, length))
        .decode()
        .split("\n")[:-1]
    )


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _chunked(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(islice(items, size)), [])


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _tuples_to_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch([*map(pa.array, zip(*chunk))], column_names)
        for chunk in _chunked(rows, _BATCH_ROWS)
    )
