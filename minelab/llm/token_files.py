"""Token ids of documents in compressed binary blocks.

A set of token files is a folder with two tables that Spark writes and reads on
any store:

* ``dictionary``: one row with a zstandard dictionary trained on serialized id
  arrays, and its SHA-256 ``dictionary_hash``;
* ``blocks``: documents in ascending id order, a few MB in each row.  ``data`` holds
  one zstandard frame after another, one for each document; ``doc_ids``, ``ends``
  (where each frame ends) and ``counts`` (ids in it) are the index.  ``part`` and
  ``block`` order the rows, ``first_id`` and ``last_id`` let a scan skip the others,
  and ``dictionary_hash`` names the dictionary that decompresses them.

A single document is read without its neighbours: see :func:`read_document`.
Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from minelab.llm.chunks import LAST_LATIN, ChunkMemory, cut_texts, read_tokenizer, tokenizer_of
from minelab.llm.shingles import text_slices

BLOCK_BYTES = 4 << 20
#: Bytes of texts encoded at a time.
SLICE_BYTES = 2 << 20
#: About 50 MB of chunks for each Python worker, which keeps them while it waits for other jobs.  Most chunks beyond
#: the first ones are seen once: with four times as many, encoding takes about a tenth less time.
MEMORY_ENTRIES = 300_000
#: The dictionary is trained on the first characters of about so many documents, chosen by a hash of their ids
#: from the whole table; it only affects sizes.
TRAINING_DOCS, TRAINING_CHARS, DICTIONARY_BYTES = 2_000, 4_000, 64 << 10

BLOCKS = ("part int, block int, first_id long, last_id long, n_ids long, dictionary_hash string, "
          "doc_ids array<long>, ends array<long>, counts array<long>, data binary")


def chunk_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """A function that gives the serialized ids of a chunk.

    If texts are only mapped byte by byte before they are merged, a word of Latin letters is
    one unit, with the space before it but not with a line end.  The merges are called
    for it without the steps before.
    """
    def encode(chunk: str) -> bytes:
        return array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    before = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(before, ByteLevel) or before.add_prefix_space:
        return encode
    latin = filter(str.isalpha, map(chr, range(ord(LAST_LATIN) + 1)))
    mapped = str.maketrans({c: before.pre_tokenize_str(c)[0][0] for c in latin})
    space = before.pre_tokenize_str(" ")[0][0]
    line_end = encode("\n")
    merge = tokenizer.model.tokenize

    def word_ids(word: str, before: str = "") -> bytes:
        return array("I", [token.id for token in merge(before + word.translate(mapped))]).tobytes()

    def encode_fast(chunk: str) -> bytes:
        word = chunk[1:]
        if max(chunk) > LAST_LATIN:
            return encode(chunk)
        if chunk[0] == " " and word.isalpha():
            return word_ids(word, space)
        if chunk[0] == "\n" and word.isalpha():
            return line_end + word_ids(word)
        return word_ids(chunk) if chunk.isalpha() else encode(chunk)

    return encode_fast


@lru_cache(maxsize=4)
def _memory(definition: str) -> ChunkMemory:
    return ChunkMemory(chunk_encoder(tokenizer_of(definition)), MEMORY_ENTRIES)


def encode_texts(definition: str, texts: pa.Array) -> Iterator[bytes]:
    """The serialized ids of each text, without special tokens added; NULL counts as empty.

    Each different chunk of a slice of texts is looked up once.
    """
    memory = _memory(definition)
    for _, _, data, offsets in text_slices(texts, SLICE_BYTES):
        if not len(data):
            yield from [b""] * (len(offsets) - 1)
            continue
        chunks, before = cut_texts(data, offsets)
        chunks = chunks.dictionary_encode()
        ids = pa.array([memory[chunk] for chunk in chunks.dictionary.to_pylist()], pa.large_binary()).take(chunks.indices)
        _, places, values = ids.buffers()
        ends = np.frombuffer(places, np.int64)[before].tolist()
        values = memoryview(values)
        yield from (bytes(values[begin:end]) for begin, end in zip(ends, ends[1:]))


def encode_text(definition: str, text: str | None) -> bytes:
    """The serialized ids of one text."""
    return next(encode_texts(definition, pa.array([text], pa.string())))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for documents like ``samples``; with too few to train on, their plain content."""
    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write all ids below the new folder ``path``.

    NULL and empty texts are documents of one id, the end.  Rows that repeat an id
    are written one after another; rows without id come first.  Other columns are
    ignored.  An empty table gives token files without documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    definition = read_tokenizer(tokenizer_path)
    end = array("I", [end_id]).tobytes()
    share = TRAINING_DOCS / max(docs.count(), 1)
    some = docs.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < share).select(F.substring("text", 1, TRAINING_CHARS))
    some = some.limit(2 * TRAINING_DOCS).collect()  # more only if one id is repeated very often
    trained = train_dictionary(sorted(encode_text(definition, row[0]) + end for row in some))
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "dictionary_hash string, data binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, trained))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, trained = shared.value
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained)).compress
        part, block, size = TaskContext.get().partitionId(), 0, 0
        ids, frames, counts = [], [], []

        def packed() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {"part": part, "block": block, "first_id": min(known, default=None), "last_id": max(known, default=None),
                   "n_ids": sum(counts), "dictionary_hash": name, "doc_ids": ids, "ends": np.cumsum([len(f) for f in frames]),
                   "counts": counts, "data": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), encode_texts(definition, batch.column("text"))):
                raw += end
                ids.append(doc_id)
                counts.append(len(raw) // 4)
                frames.append(compress(raw))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield packed()
                    block, size = block + 1, 0
                    ids, frames, counts = [], [], []
        if ids:
            yield packed()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                        ("n_ids", pa.int64()), ("dictionary_hash", pa.string()), ("doc_ids", longs), ("ends", longs),
                        ("counts", longs), ("data", pa.binary())])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _decompressor(spark: SparkSession, path: str):
    """A function that gives the decompressor of a block, after checking the hash that the block names."""
    name, trained = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(trained))

    def of(wanted: str) -> zstandard.ZstdDecompressor:
        if wanted != name:
            raise ValueError(f"the block needs dictionary {wanted}, the folder has {name}")
        return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))

    return of


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from the files.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` the
    unsigned CRC-32 of its serialized ids, the end included.
    """
    of = _decompressor(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                decompress, begin, sums = of(row["dictionary_hash"]).decompress, 0, []
                for end in row["ends"]:
                    sums.append(zlib.crc32(decompress(row["data"][begin:end])))
                    begin = end
                n = len(sums)
                counts = np.array(row["counts"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["block"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(np.cumsum(counts) - counts), pa.array(counts),
                     pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # One row for each block, then for each part: the running sums stay small.
    sizes = blocks.select("part", "block", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.sum("n").over(before).alias("earlier"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.sum("n_ids").over(before).alias("in_part")).join(parts, "part").select(
        "part", "block", (F.coalesce("in_part", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("before"))
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document (the first of that id), or None: only its block is read and only its frame decompressed."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    row = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).withColumn(
        "at", F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")).where("at > 0").select(
        "dictionary_hash", F.expr("if(at > 1, ends[at - 2], 0L)").alias("begin"),
        F.expr("ends[at - 1]").alias("end"), "data").select(
        "dictionary_hash", F.expr("substring(data, int(begin) + 1, int(end - begin))").alias("frame")).first()
    if row is None:
        return None
    raw = _decompressor(spark, path)(row["dictionary_hash"]).decompress(bytes(row["frame"]))
    return np.frombuffer(raw, "<u4").tolist()
