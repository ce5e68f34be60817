"""SentencePiece ids of whole texts, and the texts of ids.

Works for BPE models, whose ids follow from merges and not from a best total
score.  No merge crosses the border in front of a word, so texts of any length
are cut at single spaces, distinct cuttings are encoded once, and the ids are
joined; they equal the library's ids of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from richlens.llm.piece_codes import sentence_codes
from richlens.llm.words import slices

# Ids whose texts are held at a time.
DECODED_AT_ONCE = 1 << 18


def encode(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text.

    Null and empty texts have no ids.  Other columns stay; a column of the new
    name is replaced.
    """
    kept = [c for c in docs.columns if c != ids_col]
    source = docs.select(*kept)
    place = kept.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = sentence_codes(model_file)
        for batch in batches:
            for first, stop, _, _ in slices(batch.column(place)):
                rows = batch.slice(first, stop - first)
                ids = list(codes.encode(rows.column(place)))
                lengths = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], [*kept, ids_col])

    return source.mapInArrow(encoded, source.withColumn(ids_col, F.lit(None).cast("array<int>")).schema)


def decode(rows: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of every list of ids.

    No ids give an empty text, a null list gives null.  The model's word mark
    (U+2581) inside an encoded text comes back as a space.  Other columns stay;
    a column of the new name is replaced.
    """
    kept = [c for c in rows.columns if c != text_col]
    source = rows.select(*kept)
    place = kept.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            column = batch.column(place)
            ids, offsets, known = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy(), column.is_valid().to_pylist()
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + DECODED_AT_ONCE, "right")) - 1)
                texts = [model.decode(ids[offsets[k] : offsets[k + 1]].tolist()) if known[k] else None for k in range(at, to)]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, pa.array(texts, pa.string())], [*kept, text_col])
                at = to

    return source.mapInArrow(decoded, source.withColumn(text_col, F.lit(None).cast("string")).schema)
