"""The operators applied to the tables of a folder: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minelab.llm import fingerprints
from minelab.llm.decontamination import find_contamination
from minelab.llm.language import fit_language_model, identify_languages
from minelab.llm.licenses import scan_licenses
from minelab.llm.line_duplicates import fuzzy_line_duplicates
from minelab.llm.manifest import leaf_digest, write_manifest
from minelab.llm.middle import move_middles, restored
from minelab.llm.mixing import mix_sources
from minelab.llm.near_duplicates import near_duplicates
from minelab.llm.quality import fit_quality_model, score_quality
from minelab.llm.simhash import simhash_duplicates
from minelab.llm.stored import stored
from minelab.llm.token_counts import token_counts
from minelab.llm.token_files import read_digests, write_token_files
from minelab.session import fresh_path

#: The end id of the byte-level vocabulary's token files.
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by their ids, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix whose sources weigh 5, 2, 1, repeating."""
    return mix_sources(table(spark, data_dir, "documents"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of these with their last third replaced by the next text's beginning.

    A measure of how well fingerprints tell an edited copy (``near_edited``) from
    another document (``near_next``).  NULL counts as an empty text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(rows, "doc_id", {"own": fingerprints.sketch(F.col("text"))}).withColumn("n", F.char_length("text"))
    cut = F.floor(F.col("n") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n") - cut), F.substring("next.text", F.lit(1), cut))
    rows = rows.select("doc_id", F.col("n").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                       "own", fingerprints.sketch(edited).alias("edited"), F.col("next.own").alias("other"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return edited_fingerprints(table(spark, data_dir, "documents"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents with its component of near-equal lines, and whether it is kept."""
    return fuzzy_line_duplicates(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents for the lower-case vocabulary with word ends."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.where(~held_out()))
    scored = score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-equal documents, by shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, and describe each document from the files."""
    path = fresh_path(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_digests(spark, path)


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, and components of those that differ in at most two bits."""
    return simhash_duplicates(table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Merkle manifest of all documents and find those that lost their line breaks.

    The loss is simulated for every document whose id has an even CRC-32, as a
    measure of what the manifest notices: only documents with line breaks change.
    """
    docs = table(spark, data_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*columns, F.col("text"))
    damaged = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    current = F.when(damaged, leaf_digest(*columns, F.translate("text", "\n", ""))).otherwise(F.col("leaf"))
    rows = docs.withColumn("leaf", leaf).select("source", "doc_id", "leaf", current.alias("current"))
    return write_manifest(stored(rows, "digests"), fresh_path(spark, "manifest"))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the middles of all documents, with digests of each output and of the text restored from it."""
    moved = move_middles(table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
