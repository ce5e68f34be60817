"""Document lengths in flat token files that have no index.

A flat file is nothing but token ids of a fixed width, documents divided by an
end-of-document id.  Spark's line reader deals any file out in pieces, cutting
behind a byte that never lies inside an end id.  Each piece is searched block by
block with numpy.  Where a block stands in its file follows from the sizes of the
blocks before it, and where its first document began from their last ends, so
running sums and maxima stitch documents that cross any number of borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
# Line readers skip this mark at the start of a file; here it is part of the ids.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _places(content: bytes, mark: bytes) -> np.ndarray:
    """Every byte position at which ``mark`` begins."""
    data, n = np.frombuffer(content, np.uint8), max(0, len(content) - len(mark) + 1)
    return np.flatnonzero(np.logical_and.reduce([data[k : k + n] == byte for k, byte in enumerate(mark)]))


def document_lengths(spark: SparkSession, folder: str, end_id: int = 0, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files under ``folder``: file (its whole path), document
    (its number in the file, from 0), start, n_tokens (with the end id, if it has one) and ended.

    Ids behind a file's last end are a last document with ``ended`` false.  An
    empty file has no documents; two neighbouring ends are a document of one
    token.  Files may have any size, and large ones are read by several tasks; a
    file whose size is no multiple of the token width is an error.
    """
    mark, width = np.array([end_id], token_type).tobytes(), np.dtype(token_type).itemsize
    cut = next(bytes([b]) for b in (mark[-1], *b"\nQ\r \t") if 0 < b < 128 and b not in mark[:-1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, reached = 0, None
        for batch in batches:
            files, splits = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
            numbers = files.indices.to_numpy()
            borders = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(splits) != 0)) + 1
            for a, b in zip([0, *borders], [*borders, len(batch)]):
                if a == b:
                    continue
                name, split = files.dictionary[int(numbers[a])].as_py(), int(splits[a])
                skipped = BYTE_ORDER_MARK if split == 0 and reached != (name, split) else b""
                reached = name, split
                content = skipped + cut.join(batch.column(3)[a:b].to_pylist()) + cut
                for at in range(0, len(content), block_tokens * width):
                    size = min(block_tokens * width, len(content) - at)
                    found = _places(content[at : at + size + width - 1], mark)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([split]), pa.array([block], pa.int64()), pa.array([found], pa.list_(pa.int64())),
                         pa.array([size], pa.int64()), pa.array([batch.column(2)[a].as_py()], pa.int64())],
                        ["file", "split", "block", "found", "bytes", "file_bytes"])
                    block += 1

    lines = spark.read.option("lineSep", cut.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_bytes"), F.col("value").cast("binary").alias("line"))
    whole = F.when(F.col("file_bytes") % width == 0, F.col("file_bytes")).otherwise(F.raise_error(F.concat(F.lit("no whole tokens in "), "file")).cast("bigint"))
    blocks = lines.mapInArrow(scan, "file string, split bigint, block bigint, found array<bigint>, bytes bigint, file_bytes bigint")
    order = Window.partitionBy("file").orderBy("split", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Without a skipped mark the blocks hold its three bytes, and perhaps a last cut, more than the file.
    extra = F.when(F.sum("bytes").over(Window.partitionBy("file")) >= F.col("file_bytes") + len(BYTE_ORDER_MARK), len(BYTE_ORDER_MARK)).otherwise(0)
    at = F.coalesce(F.sum("bytes").over(before), F.lit(0)) - extra
    placed = blocks.withColumn("at", at).select("file", "split", "block", F.call_function("div", whole, F.lit(width)).alias("size"), F.transform(
        F.filter("found", lambda x: (x + F.col("at") >= 0) & ((x + F.col("at")) % width == 0)),
        lambda x: F.call_function("div", x + F.col("at"), F.lit(width))).alias("ends"))
    stitched = placed.select(
        "file", "ends", "size", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.lead("block").over(order).isNull().alias("last"))
    tail = F.col("last") & (F.coalesce(F.array_max("ends"), "previous") < F.col("size") - 1)
    stops = F.when(tail, F.concat("ends", F.array(F.col("size") - 1))).otherwise(F.col("ends"))
    found = stitched.withColumn("stops", stops).select(
        "file", "documents", (F.size("ends")).alias("closed"), F.posexplode(F.arrays_zip(
            F.slice(F.concat(F.array("previous"), "stops"), F.lit(1), F.size("stops")).alias("previous"), F.col("stops").alias("stop"))))
    return found.select("file", (F.col("documents") + F.col("pos")).alias("document"), (F.col("col.previous") + 1).alias("start"),
                        (F.col("col.stop") - F.col("col.previous")).alias("n_tokens"), (F.col("pos") < F.col("closed")).alias("ended"))
