"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the ``docs`` of the next one.  All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minelab.llm.decontamination import find_contamination
from minelab.llm.jobs import END_ID, table, tokenizer_file
from minelab.llm.language import fit_language_model, identify_languages
from minelab.llm.mixing import mix_sources, repeat_documents
from minelab.llm.near_duplicates import near_duplicates
from minelab.llm.stored import stored
from minelab.llm.token_files import read_digests, write_token_files
from minelab.session import fresh_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every known language."""
    return identify_languages(docs, fit_language_model(docs)).where(~F.col("lang_rejected")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = find_contamination(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask for."""
    return repeat_documents(docs, mix_sources(docs))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids of all documents; return where each stands in the files."""
    path = fresh_path(spark, "token_files")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_digests(spark, path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"after_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
