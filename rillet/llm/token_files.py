"""Token ids of a corpus as ORC files in document order.

Each file holds a range of document ids in ascending order, and files follow one another
by name. ORC stores the ids of a stripe with integer run-length encoding; row indexes
and Bloom filters on ``doc_id`` let a reader skip to the stripes of a document, and
stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.order import running_start
from rillet.llm.word_tokens import WordIds

TEXTS_AT_ONCE = 256
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "lz4",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    definition: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and write ``(doc_id, ids)`` to ``path``.

    A null text has only its end id. Rows that repeat an id follow one another, ordered
    by text; rows with a null id come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                packed = [ids + end for ids in encoder.encode(part["text"].to_pylist())]
                ends = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int32)
                values = np.frombuffer(b"".join(packed), dtype="<i4")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "doc_id bigint, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, ids)`` with ``file_no``, the place of the row's file in the order.

    A filter on ``doc_id`` reads only the stripes that may hold it.
    """
    stored = spark.read.schema("doc_id bigint, ids array<int>").orc(path)
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return stored.select("doc_id", "ids", number.alias("file_no"))


def token_index(stored: DataFrame) -> DataFrame:
    """Where each document lies in the whole token stream, with a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (unsigned, over little-endian unsigned 32-bit ids).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values = ids.values.to_numpy()
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["file_no"],
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "file_no", "n_tokens", "ids_crc32"],
            )

    rows = stored.mapInArrow(digest, "doc_id bigint, file_no int, n_tokens bigint, ids_crc32 bigint")
    placed = running_start(rows, "file_no", ["doc_id", "n_tokens", "ids_crc32"], "n_tokens")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")
