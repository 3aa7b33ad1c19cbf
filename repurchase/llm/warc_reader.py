"""Parallel reader for compressed WARC archives of any size, with no index required.

Files are split into byte ranges. Each task scans its split for the gzip magic number and accepts a candidate offset
only if it decompresses to a valid record. A task reads every record that starts in its split, even if it ends past it.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from repurchase.llm.columns import with_lookup_columns

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
)
_WARC_HEADER_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
    "warc-payload-digest",
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of an uncompressed deflate block. An archive nested in a payload looks valid for at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65535
_READ_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 16 * 2**20
) -> DataFrame:
    """Read the `.warc.gz` files in `input_dir`, if any, and return one row per record.

    Columns: path, offset, record_type, record_id, refers_to_record, url, date, stated_digest, page_id and payload
    (without HTTP headers). Missing fields are null. A corrupt or truncated archive fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where(F.col("length") > 0).select(
        "path", F.explode(split_offsets).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(
                    unquote(split["path"]), split["start"], split["start"] + split_bytes
                )

    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, _READ_BYTES),
    )
    return splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, and add that response's page_id as `refers_to`.

    These values are null if the response is missing from `records`. `records` is scanned twice.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("response_id")
    )
    originals = responses.agg(F.first(F.struct("page_id", *columns)).alias("refers_to"))
    resolved_columns = {
        name: F.when(is_revisit, F.col("refers_to")[name]).otherwise(F.col(name))
        for name in columns
    }
    # Other records join on their own id to avoid skew: null join keys would all go to one partition.
    join_key = F.coalesce(records["refers_to_record"], records["record_id"])
    joined = with_lookup_columns(records, originals, {"response_id": join_key})
    return joined.withColumns(
        {
            **resolved_columns,
            "refers_to": F.when(is_revisit, F.col("refers_to.page_id")),
        }
    )


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a file://, hdfs://, s3a:// or gs:// URI, for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


class _GzipMember(NamedTuple):
    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Buffered random-access reader for the gzip members of one file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffered_at = b"", 0

    def members(self, start: int, end: int) -> Iterator[_GzipMember]:
        """Yield the gzip members that start in the byte range [start, end)."""
        end = min(end, self._size)
        position = (
            next(filter(self._starts_chain, self._candidates(start, end)), None)
            if start
            else 0
        )
        if position is None:
            return
        while position < end and (member := self._member_at(position)):
            yield member
            position = member.end
        # The next split would silently skip corrupt data near its start, so this split must report it.
        if not self._starts_chain(position):
            raise ValueError(
                f"No valid WARC record at or shortly after byte {position}"
            )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _starts_chain(self, position: int) -> bool:
        lookahead_end = min(position + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while position < lookahead_end:
            if not (member := self._member_at(position)):
                return False
            position = member.end
        return True

    def _member_at(self, start: int) -> _GzipMember | None:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, 2**14)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
        header, _, body = bytes(content).partition(b"\r\n\r\n")
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = fields.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != b"\r\n\r\n":
            return None
        return _GzipMember(
            start, position - len(decompressor.unused_data), fields, body[: int(length)]
        )

    def _read(self, position: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - position)
        if (
            not self._buffered_at
            <= position
            <= self._buffered_at + len(self._buffer) - num_bytes
        ):
            self._buffer, self._buffered_at = (
                self._file.read_at(max(num_bytes, _READ_BYTES), position),
                position,
            )
        return self._buffer[
            position - self._buffered_at : position - self._buffered_at + num_bytes
        ]


def _read_split(uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with filesystem.open_input_file(path) as file:
        try:
            for member in _ArchiveReader(file).members(start, end):
                rows.append(
                    (
                        uri,
                        member.start,
                        *map(member.fields.get, _WARC_HEADER_FIELDS),
                        *_parse_page(member),
                    )
                )
                buffered_bytes += len(member.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{uri} is damaged: {error}.") from error
    if rows:
        yield _to_record_batch(rows)


def _parse_page(member: _GzipMember) -> tuple[int | None, bytes]:
    page_id = member.fields.get("page-id", "")
    is_http = (
        member.fields.get("content-type", "").lower().startswith("application/http")
    )
    payload = member.block.partition(b"\r\n\r\n")[2] if is_http else member.block
    return int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None, payload


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=_RECORD_SCHEMA
    )
