"""Token ids of a corpus as ORC files, in document order.

The ids are an integer column, which ORC run-length encodes, in stripes that separate
tasks read. Row indexes and a Bloom filter on the document id let a reader skip
stripes and row groups that hold none of the documents it wants.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import json_encoder

LAYOUT = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"
POSITIONS = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``folder`` by ascending doc_id.

    Every document ends with ``end_id``; a NULL or empty text has that id alone. Rows
    that share a doc_id are all written, next to each other; NULL ids come first. The
    tokenizer is the path of a ``tokenizers`` JSON file that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position, encoder = TaskContext.get().partitionId(), 0, json_encoder(tokenizer)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            ids = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            lengths = np.fromiter(map(len, ids), "i8", len(ids)) // 4
            bounds = np.concatenate([[0], lengths.cumsum()])
            columns = {
                "doc_id": batch.column("doc_id"),
                "part": pa.array(np.full(len(ids), part, "i4")),
                "part_start": pa.array(position + bounds[:-1]),
                "n_tokens": pa.array(lengths),
                "ids": pa.ListArray.from_arrays(bounds.astype("i4"), np.frombuffer(b"".join(ids), "<i4")),
            }
            yield pa.RecordBatch.from_pydict(columns)
            position += int(bounds[-1])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, LAYOUT)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows; a filter on ``doc_id`` prunes stripes, and ``ids`` is read only if selected."""
    return spark.read.schema(LAYOUT).orc(folder)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each stored document lies in the corpus: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The running total inside each
    file is stored; the files' totals, one row per written partition, are summed here.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(4)), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    stored = read_token_files(spark, folder)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return (
        stored.mapInArrow(checksums, POSITIONS)
        .join(offsets, "part")
        .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
    )
