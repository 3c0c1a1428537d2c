"""A two-level index from URLs to their captures in an archive.

Captures are sorted by a key that starts with the reversed host, and stored as lines in separately compressed blocks.
Each shard has a sparse block index with the first and last key of every block. A lookup binary-searches the
block indexes and reads only the blocks that can contain its keys.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom.functions.text import strip
from leadloom.llm.member_files import read_members, write_members
from leadloom.llm.warc import CAPTURE_SCHEMA
from leadloom.sources import files

MAX_SHARDS = 10_000
MAX_KEY_LENGTH = 512
ROWS_PER_BATCH = 10_000
# Groups: host, port, path and query.
URL_PATTERN = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
# A key range and the byte range of its data block or block index.
EXTENT_SCHEMA = "low string, high string, file string, offset long, length long"


def host_key(host: Column) -> Column:
    """Build a key that sorts a domain's hosts together: `www.Blog.example.com` becomes `com,example,blog`."""
    return F.array_join(
        F.reverse(
            F.split(F.regexp_replace(F.lower(host), r"^www\d*\.|\.$", ""), r"\.")
        ),
        ",",
    )


def url_key(url: Column | str) -> Column:
    """Build the canonical sort key of a URL, such as `com,example)/path?a=1&b=2`.

    Scheme, user, default port, fragment and query parameter order are ignored. A key longer than
    `MAX_KEY_LENGTH` is truncated and suffixed with a hash of the full key.
    """
    host, port, path, query = (
        F.regexp_extract(strip(url), URL_PATTERN, group) for group in range(1, 5)
    )
    key = F.concat_ws(
        "",
        host_key(host),
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(
            query != "",
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
        ),
    )

    def truncate_key(full_key: Column) -> Column:
        checksum = F.when(F.length(full_key) > MAX_KEY_LENGTH, F.md5(full_key))
        return F.concat_ws("#", F.left(full_key, F.lit(MAX_KEY_LENGTH)), checksum)

    return F.transform(
        F.array(F.regexp_replace(key, r"[\x00-\x20]", "%20")), truncate_key
    )[0]


class CaptureIndex:
    """A URL-to-capture index stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        self.shards = sorted(
            map(
                tuple,
                spark.read.schema(EXTENT_SCHEMA).parquet(f"{folder}/shards").collect(),
            )
        )

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = 1000
    ) -> "CaptureIndex":
        """Index the captures from `write_archives` into a new folder. One URL's captures may span many shards."""
        spark = captures.sparkSession
        n_shards = min(MAX_SHARDS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        lines = captures.select(
            url_key("url").alias("key"),
            F.to_json(F.struct(*CAPTURE_SCHEMA.names)).alias("capture"),
        )
        sorted_lines = lines.repartitionByRange(
            n_shards, "key", "capture"
        ).sortWithinPartitions("key", "capture")
        write = partial(
            _write_shard,
            folder=files.qualify_path(spark, folder),
            block_lines=block_lines,
        )
        sorted_lines.mapInArrow(write, EXTENT_SCHEMA).write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return each capture that matches the key of any `url`, once. Null and unknown URLs match nothing."""
        keys = urls.where("url is not null").select(url_key("url").alias("low"))
        return self._find(keys.withColumn("high", F.col("low")))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures of each `domain` and its subdomains, once per distinct matching domain."""
        key = host_key(F.col("domain"))
        key_ranges = (
            F.struct(
                F.concat(key, F.lit(sep)).alias("low"),
                F.concat(key, F.lit(sep + chr(0x10FFFF))).alias("high"),
            )
            for sep in "),:"
        )
        return self._find(
            domains.where("domain is not null").select(F.inline(F.array(*key_ranges)))
        )

    def _find(self, key_ranges: DataFrame) -> DataFrame:
        """Look up the captures in each key range.

        Requests are sorted so that a task loads few block indexes, then repartitioned so that each block is read once.
        """
        requests = (
            key_ranges.distinct().repartitionByRange("low").sortWithinPartitions("low")
        )
        blocks = requests.mapInArrow(
            partial(_locate_blocks, folder=self.folder, shards=self.shards),
            EXTENT_SCHEMA,
        )
        grouped = blocks.repartition(
            len(self.shards) or 1, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        matches = grouped.mapInArrow(
            partial(_search_blocks, folder=self.folder), "capture string"
        )
        return matches.select(
            F.inline(F.array(F.from_json("capture", from_arrow_schema(CAPTURE_SCHEMA))))
        )


def find_overlapping_extents(
    extents: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the extents that overlap the inclusive key range `low` to `high`. `extents` must be sorted."""
    return extents[
        bisect_left(extents, low, key=itemgetter(1)) : bisect_right(
            extents, high, key=itemgetter(0)
        )
    ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in schema.split(",")]
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(dict(zip(names, zip(*chunk))))


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines, bounds = _rows(batches), []

    def encode_blocks(block: list[tuple]) -> Iterator[bytes]:
        while block:
            bounds.append((block[0][0], block[-1][0]))
            yield "".join(f"{key} {capture}\n" for key, capture in block).encode()
            block = list(islice(lines, block_lines))

    if first_block := list(islice(lines, block_lines)):
        filename, byte_ranges = write_members(
            folder, ".cdxj.gz", encode_blocks(first_block)
        )
        block_index = [
            (*key_range, filename, *byte_range)
            for key_range, byte_range in zip(bounds, byte_ranges)
        ]
        filename, (byte_range,) = write_members(
            folder, ".idx.gz", [json.dumps(block_index).encode()]
        )
        yield from _to_record_batches(
            iter([(bounds[0][0], bounds[-1][1], filename, *byte_range)]), EXTENT_SCHEMA
        )


def _locate_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, shards: list[tuple]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def load_block_index(shard: tuple) -> list[list]:
        (content,) = read_members(folder, [shard[2:]])
        return json.loads(content)

    block_requests = (
        (low, high, *block[2:])
        for low, high in _rows(batches)
        for shard in find_overlapping_extents(shards, low, high)
        for block in find_overlapping_extents(load_block_index(shard), low, high)
    )
    return _to_record_batches(block_requests, EXTENT_SCHEMA)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for block, requests in groupby(_rows(batches), key=lambda request: request[2:]):
        (content,) = read_members(folder, [block])
        keys, captures = zip(
            *(line.split(" ", 1) for line in content.decode().split("\n")[:-1])
        )
        matches = (
            (capture,)
            for low, high, *_ in requests
            for capture in captures[bisect_left(keys, low) : bisect_right(keys, high)]
        )
        yield from _to_record_batches(matches, "capture string")
