"""Writer for WARC 1.1 archives, with one gzip member per record and payload deduplication."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.errors import SettingsError
from repurchase.llm.warc_reader import resolve_filesystem
from repurchase.storage import glob_paths, materialize, qualify_path

_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that need no percent-encoding in a URI, besides letters and digits.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return a file manifest of (path, records, bytes).

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest page_id becomes a response and
    the rest become revisits. Rows that tie for that id are all responses, and null ids sort last. A null html becomes
    an empty payload and a null url becomes `about:blank`. Other columns are ignored, and empty input writes no files.

    `output_dir` must not already contain archives. Each file is written to a temporary path and renamed when complete.
    A retried task overwrites its own file, so executor loss neither drops nor duplicates records.
    """
    spark = pages.sparkSession
    if glob_paths(spark, f"{output_dir}/*.warc.gz"):
        raise SettingsError(f"{output_dir} holds archives already.")
    output_uri = qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("sha", F.sha2("payload", 256))
    originals = (
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (
            _serialize_record(date, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        filesystem, path = resolve_filesystem(output_uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            sizes = [
                file.write(zlib.compress(record, level, wbits=31))
                for record in chain([first_record], records)
            ]
        filesystem.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            [[f"{output_uri}/{name}"], [len(sizes)], [sum(sizes)]],
            schema=_MANIFEST_SCHEMA,
        )

    joined = payloads.join(materialize(originals, "originals"), "sha", "left")
    return materialize(
        joined.mapInArrow(write_partition, "path string, records long, bytes long"),
        "archives",
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, sha),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{sha}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, sha) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _make_record_id(page_id: int | None, sha: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha}').urn}>"
