"""Length-delimited binary files of token ids with a separate offset index.

One record holds one document::

    8 bytes  payload length
    4 bytes  masked CRC-32 of these 8 bytes
    payload  key (8 bytes, signed), bytes per id (1 byte), ids
    4 bytes  masked CRC-32 of the payload
    1 byte   newline

All numbers are little-endian. Ids take two bytes when the vocabulary allows,
else four. Files are written and read by Spark's own writers and readers, so
any store Spark reaches will do, and output of lost or repeated tasks never
becomes visible. Records follow each other in ascending order of the key, over
the files in order of their names. The index, a Parquet table beside the files, gives each record's file and
byte offset, for reading records in shuffled order.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlapse.llm.tokens import SLICE_BYTES, encoder
from viewlapse.llm.words import row_slices, text_buffers

HEAD, KEY = "<QI", "<qB"
HEAD_BYTES, KEY_BYTES, TAIL_BYTES = 12, 9, 5
FILE_BYTES = 256 << 20  # text that goes into one file; a task reads a file whole
_WIDTHS = {2: "<u2", 4: "<u4"}


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that a checksum of checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    payload = struct.pack(KEY, key, width) + ids.astype(_WIDTHS[width]).tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload)), b"\n"))


def parse(data: bytes | memoryview, at: int = 0) -> tuple[int, np.ndarray, int]:
    """Key and ids of the record at byte ``at``, and where the next one begins.

    Raises ValueError when a length or checksum doesn't hold.
    """
    if at + HEAD_BYTES > len(data):
        raise ValueError(f"record at byte {at} is cut off")
    length, check = struct.unpack_from(HEAD, data, at)
    body, end = at + HEAD_BYTES, at + HEAD_BYTES + length
    if masked_checksum(bytes(data[at:at + 8])) != check or end + TAIL_BYTES > len(data):
        raise ValueError(f"record at byte {at} has a damaged length")
    payload = data[body:end]
    if masked_checksum(payload) != struct.unpack_from("<I", data, end)[0]:
        raise ValueError(f"record at byte {at} has a damaged payload")
    key, width = struct.unpack_from(KEY, payload)
    return key, np.frombuffer(payload, _WIDTHS[width], offset=KEY_BYTES), end + TAIL_BYTES


def write_records(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                  key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write ``path/data`` and ``path/index``.

    ``tokenizer`` is the JSON text of a ``tokenizers`` definition. A null text
    counts as empty, so its record holds ``end_id`` alone. The key is an
    integer; a null key raises, since it has no place in the order. Rows with
    equal keys keep a record each, in order of their texts. Large tables get more files, not larger ones.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        width = 2 if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            for part in row_slices(batch, "t", SLICE_BYTES):
                ids, rows = own.encode(*text_buffers(part.column("t")))
                frames = [frame(k, np.append(ids[a:b], end_id), width)[:-1]
                          for k, a, b in zip(part.column("k").to_pylist(), rows[:-1], rows[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["value"])

    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    rows = rows.withColumn("k", F.coalesce("k", F.raise_error(F.lit(f"{key} is null"))))
    files = math.ceil((rows.agg(F.sum(F.octet_length("t"))).head()[0] or 0) / FILE_BYTES)
    many = files > int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(*([files] if many else []), "k").sortWithinPartitions("k", "t").mapInArrow(encode, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\n").text(f"{path}/data"))
    index_records(spark, f"{path}/data").write.parquet(f"{path}/index")


def _files(spark: SparkSession, data_path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(data_path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def index_records(spark: SparkSession, data_path: str) -> DataFrame:
    """The offset index of a folder of record files: key, file, byte offset, bytes and ids."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data):
                    length, _ = struct.unpack_from(HEAD, data, at)
                    key, width = struct.unpack_from(KEY, data, at + HEAD_BYTES)
                    end = at + HEAD_BYTES + length + TAIL_BYTES
                    rows.append((key, at, end - at, (length - KEY_BYTES) // width))
                    at = end
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["file", "key", "offset", "bytes", "n_tokens"])

    return _files(spark, data_path).mapInArrow(scan, "file string, key long, offset long, bytes long, n_tokens long")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of ``path`` with its ``key``, ``start`` (ids in all records before it), ``n_tokens`` and ``ids``.

    Checksums are verified; a damaged record raises. Each task holds one file.
    """
    totals = spark.read.parquet(f"{path}/index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    starts = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, start = memoryview(content.as_buffer()), 0, 0
                while at < len(data):
                    rows = []
                    while at < len(data) and len(rows) < 1000:
                        key, ids, at = parse(data, at)
                        rows.append((key, start, len(ids), ids.astype("<u4").tobytes()))
                        start += len(ids)
                    keys, begins, counts, blobs = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows)), pa.array(keys, pa.int64()), pa.array(begins, pa.int64()),
                         pa.array(counts, pa.int64()), pa.array(blobs, pa.binary())],
                        names=["file", "key", "own", "n_tokens", "ids"])

    found = _files(spark, f"{path}/data").mapInArrow(load, "file string, key long, own long, n_tokens long, ids binary")
    return found.join(starts, "file").select("key", (F.col("own") + F.col("before")).alias("start"), "n_tokens", "ids")
