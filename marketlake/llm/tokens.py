"""Token ids of whole texts, and a corpus of token ids in ORC files.

Tokenizing is dominated by words, and most words of a corpus recur. ``WordEncoder`` therefore keeps
the ids of the words it has met and gives only new ones to the tokenizer; the ids are those that the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import fresh_dir
from marketlake.sources.files import read_source

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2

LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
SMALL_LETTERS = "".join(c for c in LETTERS if c == c.lower())
# The tokenizer's vocabulary writes bytes as characters: those without a visible one are numbered from 256.
BYTE_MARKS = np.arange(256, dtype="<u4")
BYTE_MARKS[[*range(33), *range(127, 161), 173]] = range(256, 324)
BYTE_MARKS[32] = 32  # spaces part words
# Characters at a word's end that the tokenizer always splits from its letters.
TRAILING = ".,;:!?*$%&#|)]}\"-"

TOKEN_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("shard", T.IntegerType()),
    T.StructField("shard_start", T.LongType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("ids", T.ArrayType(T.IntegerType(), False))])


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, or in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordEncoder:
    """Ids of whole texts from a tokenizer that lower-cases, drops white space and marks word ends.

    No token spans white space, so a text's ids are those of its words in order. Words are split, told
    apart and looked up in Arrow, and only new ones go to the tokenizer. At most ``limit`` words are kept;
    then the store starts anew.
    """

    def __init__(self, path: str, limit: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        # Small letters need no normalising and no splitting but at spaces, which is half of the work.
        self.whole = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.by_spaces = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Keep the empty word alone, which has no ids."""
        self.words, self.ids, self.ends = pa.array([""]), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Words of small letters only are encoded together: each is one run of ids with one word end."""
        letters = pc.equal(pc.utf8_trim(words, SMALL_LETTERS), "")
        small = words.filter(letters)
        edges = np.append(np.arange(0, len(small), 2000), len(small)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(edges, small), " ").to_pylist()
        lines = (BYTE_MARKS[np.frombuffer(line.encode(), np.uint8)].tobytes().decode("utf-32-le") for line in lines)
        ids = self._encode(self.by_spaces, lines, 1)
        self._keep(small, ids, np.flatnonzero(self.ends_word[np.concatenate(ids)]) + 1)
        others = words.filter(pc.invert(letters))
        ids = self._encode(self.whole, others.to_pylist(), 2000)
        self._keep(others, ids, np.cumsum([len(x) for x in ids]))

    def _encode(self, steps: tuple, texts: Iterable[str], size: int) -> list[np.ndarray]:
        """Ids of each text; the tokenizer's own results are large, so only ``size`` texts have them at once."""
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = steps
        texts, ids = iter(texts), [self.ids[:0]]
        while part := list(islice(texts, size)):
            ids += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return ids

    def _keep(self, words: pa.Array, ids: list[np.ndarray], ends: np.ndarray) -> None:
        """Store words with their ids and where each word's end."""
        flat, ends = np.concatenate(ids), ends[len(ends) - len(words):]
        self.words = pa.concat_arrays([self.words, words])
        self.ends = np.concatenate([self.ends, ends + len(self.ids)]).astype(np.int64)
        self.ids = np.concatenate([self.ids, flat])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the store, learning those that it lacks."""
        found = pc.index_in(words, value_set=self.words)
        if found.null_count:
            new = words.filter(found.is_null()).unique()
            if len(self.words) + len(new) > self.limit:
                self._forget()
                new = words.filter(pc.not_equal(words, "")).unique()
            self._learn(new)
            found = pc.index_in(words, value_set=self.words)
        return found.to_numpy()

    def encode(self, texts: pa.Array, end_ids: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text followed by ``end_ids``, and where each text ends."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        # Most words are letters, perhaps with marks after them: both parts are looked up apart.
        marks = pc.utf8_ltrim(words, LETTERS)
        plain = pc.equal(pc.utf8_rtrim(marks, TRAILING), "")
        core = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, TRAILING)), words)
        numbers = self._numbers(pa.concat_arrays([core, pc.if_else(plain, marks, "")])).reshape(2, -1)
        parts = numbers.T[coded.indices.to_numpy()].ravel()
        sizes = np.diff(self.ends, prepend=0)[parts]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.ends[parts] - ends, sizes)]
        ends = np.concatenate([[0], ends])[2 * (split.offsets.to_numpy()[1:] - split.offsets[0].as_py())]
        for end_id in end_ids:
            ids = np.insert(ids, ends, np.uint32(end_id))
            ends = ends + np.arange(1, len(ends) + 1)
        return ids, ends


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded(batch: pa.RecordBatch, path: str, end_id: int,
            size: int = 4_000_000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and where each document's end, for about ``size`` bytes of text at a time.

    Every document is followed by the end id; a NULL text is empty.
    """
    text = batch.column("text")
    before = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        if start < stop:
            part = batch.slice(start, stop - start)
            yield part.column("doc_id"), *encoder(path).encode(part.column("text"), (end_id,))
    pa.default_memory_pool().release_unused()  # else each worker holds on to some 200 MB


def write_tokens(docs: DataFrame, out: str, tokenizer: str, end_id: int = END_OF_TEXT,
                 partitions: int | None = None) -> None:
    """Write documents' token ids to ORC files in ascending order of ``doc_id``.

    Documents are dealt out by ranges of ``doc_id``, so files hold separate ranges and each is
    sorted. ORC stores ids run-length encoded in stripes, with a row index and a Bloom filter on
    ``doc_id``: readers take stripes in parallel and skip those that cannot hold a wanted id.
    A NULL text is empty and has the end id alone; NULL ids come first; rows that share an id are
    ordered by their text. ``shard`` numbers the files and ``shard_start`` counts a file's ids
    before the document.
    """
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_ids, found, ends in encoded(batch, tokenizer, end_id):
                sizes = np.diff(ends, prepend=0)
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.cast(pa.int64()), pa.array(np.full(len(sizes), shard, np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes),
                     pa.ListArray.from_arrays(offsets, pa.array(found.view(np.int32)))],
                    names=TOKEN_SCHEMA.names)
                start += int(ends[-1])

    docs = docs.select("doc_id", "text")
    ranged = docs.repartitionByRange(partitions, "doc_id") if partitions else docs.repartitionByRange("doc_id")
    (ranged.sortWithinPartitions("doc_id", "text").mapInArrow(ids, TOKEN_SCHEMA).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").option("orc.create.index", "true")
     .option("orc.stripe.size", str(64 * 1024 ** 2)).orc(out))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents' token ids as ``write_tokens`` stored them, with ``start``: all ids before each one.

    Each file's total comes from its ``n_tokens`` column alone; the totals, one per file, are summed
    in file order and broadcast.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).orc(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    bases = totals.selectExpr("shard", "sum(total) over (order by shard) - total as base")
    return rows.join(F.broadcast(bases), "shard").withColumn("start", F.col("base") + F.col("shard_start")).drop("base")


@F.pandas_udf(T.LongType())
def ids_crc32(ids):
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def token_digests(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store the token ids of all documents and return each one's place, length and checksum."""
    out = fresh_dir(spark, "token_ids")
    write_tokens(read_source(spark, source_dir, "documents"), out, tokenizer or tokenizer_path())
    return read_tokens(spark, out).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
                                          ids_crc32("ids").alias("ids_crc32"))
