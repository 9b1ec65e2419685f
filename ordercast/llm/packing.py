"""Packing tokenised documents into sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.byte_bpe import byte_bpe
from ordercast.llm.tables import column, stored

PER_TASK = 100_000  # pieces that one task packs; what its last open sequences waste is shared by so many


def pieces(docs: DataFrame, model: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Each text's tokens, ``end_id`` after them, cut into pieces of at most ``length`` tokens.

    Only the first piece may be shorter than ``length``.  Returns ``id_col``, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers).  A null or empty text is the end token alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(model), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, counts = [], []
            for text in batch[1].to_pylist():
                ids = bpe.encode(text) + end
                size, view = len(ids) // 4, memoryview(ids)
                starts = [0, *range(size % length or length, size, length)]
                rows += [(k, a, b - a, zlib.crc32(view[4 * a:4 * b])) for k, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]
                counts.append(len(starts))
            if rows:
                owner = pa.array(np.repeat(np.arange(len(counts)), counts))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch[0].take(owner), *columns], names=[batch.schema[0].name, "piece", "start", "length", "ids_crc32"])

    source = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col))
    return source.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each item, in the order given.

    With N(g) open bins that have room for g more, an item goes into the open bin that makes the sum of all
    N(g) squared smallest; on ties the fullest one.  A new bin is opened only where no open one has room.  Given
    lengths that fall, this leaves few bins open.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    n = np.zeros(capacity + 1, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for k, size in enumerate(lengths.tolist()):
        # Taking a bin of gap g lowers the sum by 2 N(g) - 1; one of gap g - size raises it by 2 N(g - size) + 1.
        cost = 2 * (n[:capacity + 1 - size] - n[size:]) + 2
        cost[0] = 1 - 2 * n[size]  # a full bin is not open
        cost[n[size:] == 0] = np.iinfo(np.int64).max
        gap = int(cost.argmin()) + size
        if n[gap]:
            chosen = open_bins[gap].pop()
            n[gap] -= 1
        else:
            gap, chosen, made = capacity, made, made + 1
        bins[k], offsets[k] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            n[gap - size] += 1
    return bins, offsets


def pack_documents(docs: DataFrame, model: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens.

    Returns the rows of ``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its
    sequence.  Places have no gaps.  Only documents longer than a sequence are cut.  Pieces are
    dealt to tasks by hash, so every task sees the same mix of lengths and packs its share alone;
    a task that runs again gives the same sequences.  An empty table gives an empty one.
    """
    cut = stored(pieces(docs, model, capacity, end_id, id_col, text_col).withColumnRenamed(id_col, "id"), "pieces")
    n_tasks = max(1, -(-cut.count() // PER_TASK))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (parts := [part for part in batches if len(part)]):
            return
        rows = pd.concat(parts)
        rows = rows.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, rows["offset"] = sum_of_squares(rows["length"].to_numpy(np.int64), capacity)
        rows["sequence_id"] = bins + (TaskContext.get().partitionId() << 32)
        yield rows

    dealt = cut.repartition(n_tasks, F.xxhash64("id", "piece", "ids_crc32"))
    return dealt.mapInPandas(place, cut.schema.add("sequence_id", "long").add("offset", "long")).withColumnRenamed("id", id_col)
