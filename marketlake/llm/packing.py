"""Packing documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.llm.common import staged
from marketlake.llm.tokens import encoded, tokenizer_path
from marketlake.sources.files import read_source

SEQUENCE_TOKENS = 4096
SEPARATOR = 1
# Pieces packed together; large enough that a group's last, part-filled sequence does not matter.
GROUP_PIECES = 200_000

_PIECES = [("doc_id", T.LongType()), ("piece", T.IntegerType()), ("start", T.LongType()),
           ("length", T.LongType()), ("ids_crc32", T.LongType())]
PIECE_SCHEMA = T.StructType([T.StructField(*f) for f in _PIECES])
PACKED_SCHEMA = T.StructType([T.StructField(*f) for f in [*_PIECES, ("sequence_id", T.LongType()),
                                                          ("offset", T.LongType())]])


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = SEPARATOR) -> DataFrame:
    """Documents as token pieces of at most ``size`` ids; only longer documents are cut."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, ids, ends in encoded(batch, tokenizer, end_id):
                places = zip(doc_ids.to_pylist(), [0, *ends[:-1].tolist()], ends.tolist())
                rows = [(doc, (at - start) // size, at - start, min(size, end - at), zlib.crc32(ids[at:min(at + size, end)]))
                        for doc, start, end in places for at in range(start, end, size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    names=PIECE_SCHEMA.names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


class _Lengths:
    """Unpacked lengths with their counts; finds the longest one that fits a gap."""

    def __init__(self, lengths: np.ndarray):
        self.count = np.bincount(lengths).tolist()
        self.present = sum(1 << n for n, c in enumerate(self.count) if c)

    def longest(self, gap: int) -> int:
        """The longest unpacked length of at most ``gap``, or 0."""
        return max((self.present & ((1 << (gap + 1)) - 1)).bit_length() - 1, 0)

    def take(self, n: int) -> int:
        self.count[n] -= 1
        if not self.count[n]:
            self.present ^= 1 << n
        return n

    def give(self, n: int) -> None:
        self.count[n] += 1
        self.present |= 1 << n

    def pair(self, gap: int, over: int) -> tuple[int, int] | None:
        """Two unpacked lengths of at most ``gap`` together and more than ``over``, as many as fit."""
        best, found = over, None
        first = self.longest(gap - 1)
        while first and 2 * first > best:
            second = self.longest(min(first, gap - first))
            if second == first and self.count[first] < 2:
                second = self.longest(first - 1)
            if second and first + second > best:
                best, found = first + second, (first, second)
                if best == gap:
                    break
            first = self.longest(first - 1)
        return found


def best_two_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of ``size``, each the lengths put in it.

    A bin is filled greedily with the longest length that fits. If a gap is left, the bin's smallest
    length is replaced with the two unpacked ones that fill its place and the gap most tightly.
    """
    left, bins = _Lengths(lengths), []
    while left.present:
        filled, gap = [], size
        while n := left.longest(gap):
            filled.append(left.take(n))
            gap -= n
        if gap and left.present and (two := left.pair(gap + filled[-1], filled[-1])):
            left.give(filled.pop())
            filled += map(left.take, two)
        bins.append(filled)
    return bins


def pack(spark: SparkSession, cut: DataFrame, size: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a sequence and its place there, sequences gapless from 0.

    Pieces are stored once and dealt out evenly in groups of about ``group``; each group is packed
    on its own, so the work grows with the input and at most one sequence per group is part-filled
    for want of pieces. Which pieces of equal length go where follows the stored order.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        lengths, by_length = table.column("length").to_numpy(), defaultdict(list)
        for row, n in enumerate(lengths.tolist()):
            by_length[n].append(row)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 32
        for number, filled in enumerate(best_two_fit(lengths, size)):
            at = 0
            for n in filled:
                row = by_length[n].pop()
                sequence[row], offset[row] = first + number, at
                at += n
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=20_000)

    cut = staged(spark, cut, "pieces")
    groups = max(1, round(cut.count() / group))
    return cut.repartition(groups).mapInArrow(fill, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, each followed by a separator id, into sequences of 4096 tokens."""
    docs = read_source(spark, source_dir, "documents")
    return pack(spark, pieces(docs, tokenizer or tokenizer_path()))
