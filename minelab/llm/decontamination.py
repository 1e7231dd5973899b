"""Benchmark passages in documents, found by winnowing.

Of every ``w`` consecutive word ``k``-grams, the one with the smallest hash is kept.
Two texts that share ``w + k - 1`` words in a row therefore keep a common hash.
Kept hashes of documents are joined with those of the benchmark; where they meet,
the hit is extended to all windows around it and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.llm.stored import stored
from minelab.llm.words import let, shingles, words

WINDOW_WORDS = 10
GRAM_WORDS = 5


def winnowed(grams: Column, w: int) -> Column:
    """The distinct smallest hashes of every ``w`` consecutive grams (of all, if there are fewer)."""
    return let(grams, lambda g: F.array_distinct(F.when(F.size(g) == 0, g).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(g) - w)),
        lambda i: F.least(*[F.get(g, i + j) for j in range(w)]) if w > 1 else F.get(g, i)))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    A window is ``WINDOW_WORDS`` consecutive words of a benchmark item, or all words of
    a shorter one.  ``n_hit`` words of the document lie in an occurrence of a
    window; ``n_items`` items have such windows, and ``items_sha256`` is the hash of
    their ids (as text, sorted, comma-joined).  Words are lower-cased (A-Z).

    NULL texts have no words.  Benchmark rows without id or words are ignored,
    repeated ones count once.  Each row is judged by its own text, also if it repeats
    an id or has none.  Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col).cast("string")).alias("w"))
    items = stored(items.where("item is not null and size(w) > 0").distinct(), "benchmark_words")
    lengths = [r[0] for r in items.select(F.least(F.size("w"), F.lit(WINDOW_WORDS))).distinct().collect()]
    shortest = min(lengths, default=WINDOW_WORDS)
    k = min(GRAM_WORDS, shortest)
    w = shortest - k + 1
    known = items.select(F.explode(winnowed(shingles(F.col("w"), k), w)).alias("gram")).distinct()
    windows = items.select("item", F.explode(let(F.col("w"), lambda x: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(x) - WINDOW_WORDS + 1)),
        lambda i: F.array_join(F.slice(x, i, WINDOW_WORDS), " ")))).alias("window")).distinct()
    windows = stored(windows, "benchmark_windows")

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    key = F.md5("text")
    kept = stored(rows.select("doc_id", key.alias("key"), words(F.col("text")).alias("w")).select(
        "doc_id", "key", F.size("w").cast("long").alias("n_words"), winnowed(shingles(F.col("w"), k), w).alias("grams")), "winnowed")
    met = kept.select("doc_id", "key", F.explode("grams").alias("gram")).join(known, "gram", "left_semi")
    met = met.groupBy("key").agg(F.min("doc_id").alias("one_id"), F.collect_set("gram").alias("seeds"))

    # Each text once, with the windows of every length around its common grams.
    found = rows.withColumn("key", key).join(met, "key").where(F.col("doc_id").eqNullSafe(F.col("one_id")))
    found = found.select("key", "seeds", words(F.col("text")).alias("w"))
    found = found.withColumn("at", let(F.arrays_zip(shingles(F.col("w"), k).alias("g")), lambda g: F.filter(
        F.transform(g, lambda x, i: F.when(F.array_contains("seeds", x["g"]), i)), lambda i: i.isNotNull())))
    places = F.flatten(F.array(*[F.transform(
        F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(F.greatest(i - (n - k), F.lit(0)), i)))),
        lambda i: F.struct(i.alias("start"), F.lit(n).alias("n"))) for n in lengths or [WINDOW_WORDS]]))
    found = found.select("key", F.explode(let(F.col("w"), lambda x: F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), p["n"].alias("n"), F.array_join(F.slice(x, p["start"] + 1, p["n"]), " ").alias("window"))))).alias("p"))
    hits = stored(found.select("key", "p.*").join(windows.select("window").distinct(), "window", "left_semi").distinct(), "hits")

    hit = hits.groupBy("key").agg(F.size(F.array_distinct(F.flatten(F.collect_list(
        F.sequence(F.col("start"), F.col("start") + F.size(F.split("window", " ")) - 1))))).cast("long").alias("n_hit"))
    named = hits.select("key", "window").distinct().join(windows, "window").groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    by_text = hit.join(named, "key").select("key", "n_hit", F.size("items").cast("long").alias("n_items"),
                                            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    none = F.lit(0).cast("long")
    return kept.select("doc_id", "key", "n_words").join(by_text, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
