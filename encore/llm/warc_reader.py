"""Parallel reader for WARC archives of any size.

A task that starts in the middle of a file cannot tell whether 'WARC/1.1' begins a record or is part of a payload,
which may itself be an archive. Each task therefore lists every candidate record in its byte range, along with the next
record offset implied by its declared length. The real records are those reachable from offset 0 through these links.
Pointer jumping finds them, first within each range and then across ranges, in O(log(file size)) steps.
A '.gz' file has one gzip member per record, so its candidates are the offsets where a member can be decompressed.

Tasks open files through ``pyarrow.fs``, which supports the local filesystem, HDFS, S3, GCS and Azure.
"""

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.errors import EncoreError
from encore.operators.joins import join_lookup
from encore.sources.scratch import Store, materialize, working_tables

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_INFLATE_BYTES = 2**14
_INITIAL_PROBE_BYTES = 2**20
_BATCH_BYTES = 2**22
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")

# Longer headers are treated as malformed. This keeps malicious payloads from making the scan quadratic.
_MAX_HEADER_LINES = 256

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class BrokenArchiveError(EncoreError):
    """Raised when an archive is truncated or corrupt, so its valid records end before the file does."""


class _Header(NamedTuple):
    fields: dict[str, str]
    block_bytes: int
    successor: int


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 * 2**20, strict: bool = True
) -> DataFrame:
    """Read the ``path``, ``offset``, ``headers`` and ``payload`` of every record in the files at ``path``.

    Header names are lowercased, and a duplicate header keeps its last value. The payload is the record's content block
    without any HTTP header. Empty files yield no records. A truncated or corrupt file raises ``BrokenArchiveError``,
    or, if ``strict`` is false, yields the records before the first invalid one. Payloads are never shuffled.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter(F.col("length") > 0)
    )
    ranges = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))),
    )
    num_ranges, last_start = ranges.agg(F.count("*"), F.max("start")).first()
    num_partitions = max(
        min(num_ranges, 100 * spark.sparkContext.defaultParallelism), 1
    )

    with working_tables() as store:
        scan = partial(_scan_candidates, range_bytes=range_bytes)
        candidates = store(
            ranges.repartition(num_partitions).mapInArrow(
                scan, "path string, offset long, exit long"
            ),
            "warc",
        )
        entry_points = materialize(
            _filter_reachable(candidates, (last_start or 0) // range_bytes, store),
            "warc",
        )

    end_offsets = entry_points.select("path", F.col("exit").alias("length"))
    if strict and (
        broken := files.join(end_offsets, ["path", "length"], "left_anti").first()
    ):
        raise BrokenArchiveError(f"the records of {broken.path} do not lead to its end")
    schema = "path string, offset long, headers map<string, string>, payload binary"
    return entry_points.repartition(num_partitions).mapInArrow(_read_records, schema)


def _filter_reachable(candidates: DataFrame, max_hops: int, store: Store) -> DataFrame:
    """Return the first candidate in each byte range that is reachable from offset 0 of its file."""
    join_keys = ["path", "offset"]
    is_start = F.col("offset") == 0
    exits = candidates.select(
        "path", F.explode(F.array(F.lit(0), "exit")).alias("offset")
    ).distinct()
    nodes = candidates.join(exits, join_keys, "left_semi").withColumns(
        {"jump": F.col("exit"), "reached": is_start}
    )
    for _ in range(max_hops.bit_length()):
        nodes = store(nodes, "warc")
        targets = nodes.filter("reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_hops = nodes.select(
            "path", F.col("jump").alias("further"), F.col("offset").alias("jump")
        )
        nodes = join_lookup(
            nodes.join(targets.dropna(), join_keys, "left"),
            next_hops,
            ["path", "jump"],
            "left",
        ).select(
            *join_keys,
            "exit",
            F.col("further").alias("jump"),
            (F.col("reached") | F.col("landed").isNotNull()).alias("reached"),
        )
    return nodes.filter("reached").select(*join_keys, "exit")


def _scan_candidates(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's offset and the ``exit`` offset where its record chain leaves the range or breaks."""
    for path, length, start in _iter_rows(batches, "path", "length", "start"):
        is_gzip = path.endswith(".gz")
        with _open(path) as stream:
            stream.seek(start)
            matches = (_GZIP_MAGIC if is_gzip else _MAGIC).finditer(
                stream.read(range_bytes + _MAGIC_BYTES)
            )
            positions = [
                start + match.start()
                for match in matches
                if match.start() < range_bytes
            ]
            links = [
                (
                    pos,
                    (
                        _inflate(stream, pos)[1]
                        if is_gzip
                        else _next_record_offset(stream, pos, length)
                    ),
                )
                for pos in positions
            ]
        offsets, successors = (
            np.array([link for link in links if link[1]], np.int64).reshape(-1, 2).T
        )

        tail_idx = np.where(
            np.isin(successors, offsets),
            offsets.searchsorted(successors),
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            tail_idx = tail_idx[tail_idx]
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(offsets)),
                "offset": offsets,
                "exit": successors[tail_idx],
            }
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, offset, end in _iter_rows(batches, "path", "offset", "exit"):
        records, buffered_bytes = [], 0
        with _open(path) as stream:
            while offset < end:
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
                source, member_end = (
                    _inflate(stream, offset) if path.endswith(".gz") else (stream, None)
                )
                header = _read_header(source, 0 if member_end else offset)
                payload = source.read(header.block_bytes)
                if (
                    header.fields.get("content-type", "")
                    .lower()
                    .startswith("application/http")
                ):
                    payload = payload.partition(_BLANK_LINE)[2]
                records.append(
                    {
                        "path": path,
                        "offset": offset,
                        "headers": header.fields,
                        "payload": payload,
                    }
                )
                offset, buffered_bytes = (
                    member_end or header.successor,
                    buffered_bytes + header.block_bytes,
                )
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )


def _open(path: str) -> io.BufferedReader:
    """Open a file from its Hadoop-style URI."""
    filesystem, file_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return io.BufferedReader(filesystem.open_input_file(file_path), 2**18)


def _inflate(stream: BinaryIO, offset: int) -> tuple[BinaryIO, int | None]:
    """Decompress the gzip member at ``offset`` and return its content and end offset.

    The end offset is ``None`` unless the member is exactly one well-formed record. For any other member, such as a
    whole archive compressed at once, decompression stops early to avoid loading it into memory.
    """
    content = io.BytesIO()
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    probe_bytes = _INITIAL_PROBE_BYTES
    stream.seek(offset)
    with suppress(zlib.error):
        while not decompressor.eof and (chunk := stream.read(_INFLATE_BYTES)):
            content.write(decompressor.decompress(chunk))
            if content.tell() > probe_bytes:
                if not _may_be_one_record(content.getvalue()):
                    return content, None
                probe_bytes = 2 * content.tell()
    size = content.tell()
    is_record = (
        decompressor.eof
        and _MAGIC.match(content.getvalue())
        and _next_record_offset(content, 0, size) == size
    )
    return content, stream.tell() - len(decompressor.unused_data) if is_record else None


def _may_be_one_record(prefix: bytes) -> bool:
    if not _MAGIC.match(prefix):
        return False
    header = _read_header(io.BytesIO(prefix), 0)
    return len(prefix) <= header.successor if header else _BLANK_LINE not in prefix


def _next_record_offset(stream: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the end offset of the record at ``offset``, or ``None`` if it is malformed."""
    header = _read_header(stream, offset)
    if header is None or header.successor > file_size:
        return None
    stream.seek(header.successor - len(_BLANK_LINE))
    return header.successor if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _read_header(stream: BinaryIO, offset: int) -> _Header | None:
    """Parse the record header at ``offset``, leaving the stream at the content block. Return ``None`` if malformed."""
    stream.seek(offset + _MAGIC_BYTES)
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode(errors="replace")
        if line == "\r\n" and _CONTENT_LENGTH_PATTERN.fullmatch(
            fields.get("content-length", "")
        ):
            size = int(fields["content-length"])
            return _Header(fields, size, stream.tell() + size + len(_BLANK_LINE))
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name = line[: line.index(":")].lower()
            value = line[line.index(":") + 1 :]
            fields[name] = value.strip()
        else:
            break
    return None
