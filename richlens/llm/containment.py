"""Short test items inside long documents: leaks of a benchmark into a corpus.

Items are partitioned by size, their number of distinct word shingles.  Every
item keeps its minimum hashes, as many as an item of its partition can miss at
the asked containment, plus one; so a document that contains enough of the item
holds at least one of them, however long the document is.  Documents are read
once and tested against the kept hashes with a small table of hash bits first.
The few (document, item) pairs that meet are settled by counting all shingles
of the item in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from richlens.llm.words import counts_per_text, slices, text_shingles, word_spans

ITEM_BLOCK_CHARS = 32_000_000
TABLE_BITS = 20


def minimum_hashes(item: np.ndarray, percent: int) -> np.ndarray:
    """The least shingle hashes of an item: enough that one of them is in any set
    holding ``percent`` of the items of its size partition (a power of two)."""
    largest = (1 << len(item).bit_length()) - 1
    return item[: largest * (100 - percent) // 100 + 1]


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) for every document that holds at least
    ``percent`` of the distinct ``width``-word shingles of an item.

    Words are what stands between white space, lower-cased.  An item with
    fewer words is one shingle, its whole word sequence, and is found wherever
    these words follow each other in a document.  Null and blank items and documents are never
    found.  Repeated rows give repeated pairs.  Items are taken to the executors
    in blocks of about 32 million characters, one pass over the documents each.
    """
    asked = items.select(F.col(item_id_col).cast("bigint").alias("item_id"), F.lower(item_text_col).alias("text")).where("text is not null")
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // ITEM_BLOCK_CHARS) or 1
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.lower(text_col).alias("text"))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        part = _found_in(source, [r["item_id"] for r in rows], pa.array([r["text"] for r in rows], pa.string()), width, percent)
        found = part if found is None else found.unionByName(part)
    return found


def _word_counts(texts: pa.Array) -> np.ndarray:
    counts = [counts_per_text(word_spans(data, offsets)[0], offsets) for _, _, data, offsets in slices(texts)]
    return np.concatenate([np.zeros(0, np.int64), *counts])


def _index(names: list[int | None], texts: pa.Array, width: int, percent: int) -> tuple:
    """The shingle width, and the items' names, shingles, kept hashes in order and the items that these belong to."""
    sets = list(text_shingles(texts, width))
    kept = [minimum_hashes(s, percent) for s in sets]
    hashes = np.concatenate(kept)
    order = np.argsort(hashes, kind="stable")
    return width, names, sets, hashes[order], np.repeat(np.arange(len(sets)), [len(k) for k in kept])[order]


def _found_in(docs: DataFrame, names: list[int | None], texts: pa.Array, width: int, percent: int) -> DataFrame:
    """Items shorter than ``width`` words have an index of their own length each; all are searched in one pass."""
    widths = np.minimum(_word_counts(texts), width)
    indexes = [_index([names[k] for k in at], texts.take(pa.array(at)), int(size), percent)
               for size in np.unique(widths[widths > 0]) for at in [np.flatnonzero(widths == size)]]
    shared_indexes = docs.sparkSession.sparkContext.broadcast(indexes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((len(shared_indexes.value), 1 << TABLE_BITS), bool)
        for table, (_, _, _, hashes, _) in zip(tables, shared_indexes.value):
            table[hashes >> np.uint64(64 - TABLE_BITS)] = True
        for batch in batches:
            out: list[tuple] = []
            for table, (size, names, sets, hashes, owners) in zip(tables, shared_indexes.value):
                for doc, found in zip(batch.column(0).to_pylist(), text_shingles(batch.column(1), size)):
                    near = found[table[found >> np.uint64(64 - TABLE_BITS)]]
                    first, last = np.searchsorted(hashes, near, "left"), np.searchsorted(hashes, near, "right")
                    for k in sorted({int(o) for a, b in zip(first, last) for o in owners[a:b]}):
                        shared = int(np.isin(sets[k], found, assume_unique=True).sum())
                        if 100 * shared >= percent * len(sets[k]):
                            out.append((doc, names[k], shared, len(sets[k])))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], pa.int64()) for k in range(4)],
                                             ["doc_id", "item_id", "n_shared", "n_shingles"])

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, n_shared bigint, n_shingles bigint")
