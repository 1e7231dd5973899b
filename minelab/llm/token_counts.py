"""Token counts of whole texts for a tokenizer with word ends.

Most words of a text are in the vocabulary whole.  Which vocabulary strings encode
alone as one token is proved once, by encoding all of them; a pre-token found
among these counts as one, and only the rest is merged by the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minelab.llm.chunks import CHUNKS, ChunkMemory, read_tokenizer, tokenizer_of

WORD_END = "</w>"


def whole_tokens(definition: str) -> dict[str, int]:
    """Vocabulary strings that end a word and encode alone as their own single token, each with the count 1."""
    tokenizer = tokenizer_of(definition)
    words = [(w[: -len(WORD_END)], i) for w, i in tokenizer.get_vocab().items() if w.endswith(WORD_END)]
    words = [(w, i) for w, i in words if w and w.isascii() and not w.isspace()]
    found = tokenizer.encode_batch([w for w, _ in words], add_special_tokens=False)
    return {w: 1 for (w, i), e in zip(words, found) if e.ids == [i]}


@lru_cache(maxsize=4)
def _memory(definition: str) -> ChunkMemory:
    tokenizer = tokenizer_of(definition)
    whole = whole_tokens(definition)

    def count(chunk: str) -> int:
        # A-Z alone: other letters have rules of their own, which the tokenizer knows.
        word = chunk.strip(" \n\t\r")
        if word.isascii() and (n := whole.get(word.lower())):
            return n
        return len(tokenizer.encode(chunk, add_special_tokens=False).ids)

    return ChunkMemory(count)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether it is ``over_limit``.

    Counts are those of the tokenizers library without special tokens added.
    Strings of special tokens inside a text count as the library reads them: one
    token each.  NULL counts as empty (0 tokens).  Rows keep their ids, NULL and
    repeated ones too; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(definition.value)
        for batch in batches:
            counts = [sum(map(memory.__getitem__, CHUNKS.findall(text.as_py() or ""))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
