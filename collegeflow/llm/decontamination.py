"""Find and remove benchmark passages in documents.

A benchmark item is indexed by its windows of ten consecutive words (a shorter item is one window).
Documents are scanned in two steps, both with built-in functions only:

1. Every occurrence of a window of ``n`` words contains one of the document's shorter runs that
   start at each ``stride``-th word. Those runs are hashed and looked up in the hash set of all such runs
   of the benchmark. Only numbers take part, so a set too large for a broadcast moves no text either.
2. Around the runs found, every window is compared with the benchmark's as text.

Defined cases: null and empty texts have no word; items without a word match nothing; repeated
items count as one if they share ``item_id``; rows that repeat a ``doc_id``, or have none, are each judged
by their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table, reserves

WINDOW_WORDS = 10
#: Runs of ASCII characters that are neither letters nor digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _runs(words: Column, n: Column, stride: Column) -> Column:
    """Runs of half a window, one from each ``stride``-th word: ``n`` (words of the window), first word ``i`` (from 1), hash ``run``."""
    length = F.ceil(n / 2).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)), stride)
    runs = F.transform(starts, lambda i: F.struct(n.alias("n"), i.alias("i"), F.xxhash64(F.slice(words, i, length)).alias("run")))
    return F.filter(runs, lambda r: r["i"] + length - 1 <= F.size(words))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``item_id``, ``window`` (text) and ``n`` (its number of words)."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words_of(F.translate("text", UPPER, LOWER)).alias("w")
    ).where("size(w) > 0")
    items = items.withColumn("n", F.least(F.size("w"), F.lit(window_words)))
    starts = F.explode(F.expr("sequence(1, size(w) - n + 1)"))
    return items.select("item_id", "w", "n", starts.alias("i")).selectExpr(
        "item_id", "array_join(slice(w, i, n), ' ') as window", "n"
    ).distinct()


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: id and hash of the text. Structs with null fields are equal, so null ids join too."""
    return docs.withColumn("_key", F.struct(F.col("doc_id").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text")))


def scan_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark hits per document.

    Returns ``doc_id``, ``n_words``, ``spans`` (the words inside a window, as disjoint ranges of word
    numbers, ends exclusive) and ``item_ids`` (sorted array of the items with a window in the document).
    """
    return _scan(_with_key(docs), benchmark, window_words).drop("_key")


def _scan(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """The hits of ``scan_documents``, with the ``_key`` of each document."""
    windows = materialise(benchmark_windows(benchmark, window_words), "benchmark-windows")
    lengths = [r["n"] for r in windows.select("n").distinct().orderBy("n").collect()]  # at most window_words values

    counted = docs.select("_key", "doc_id", F.size(words_of(F.col("text"))).alias("n_words"))
    if not lengths:
        return counted.selectExpr(
            "_key", "doc_id", "n_words", "cast(array() as array<struct<start: int, end: int>>) as spans",
            "cast(array() as array<string>) as item_ids",
        )
    # Both sides fold A-Z only: how other capitals fold can depend on the letters around them.
    texts = docs.select("_key", words_of(F.translate("text", UPPER, LOWER)).alias("w"))
    known = windows.select(F.col("n").alias("of"), F.split("window", " ").alias("w"))
    wanted = known.select(F.inline(_runs(F.col("w"), F.col("of"), F.lit(1)))).select("n", "run").distinct()
    wanted = materialise(wanted, "benchmark-runs")
    # With a run at each n // 2 + 1-th word, every window holds exactly one.
    runs = texts.select("_key", F.inline(F.concat(*[_runs(F.col("w"), F.lit(n), F.lit(n // 2 + 1)) for n in lengths])))
    found = runs.join(wanted, ["n", "run"], "left_semi").groupBy("_key").agg(F.collect_set(F.struct("n", "i")).alias("found"))
    found = materialise(found, "benchmark-runs-found")
    around = """filter(flatten(transform(found, r -> transform(sequence(r.i - int(r.n div 2), r.i), i -> struct(r.n as n, i as i)))),
        at -> at.i >= 1 and at.i + at.n - 1 <= size(w))"""
    places = texts.join(found, "_key").select("_key", F.inline(F.expr(
        f"transform({around}, at -> struct(at.i - 1 as pos, at.i - 1 + at.n as end, array_join(slice(w, at.i, at.n), ' ') as window))"
    )))
    matches = materialise(places.join(windows.select("window").distinct(), "window").select("_key", "pos", "end", "window"), "benchmark-matches")
    merge = """aggregate(array_sort(collect_set(struct(pos, end))), cast(array() as array<struct<start: int, end: int>>),
        (spans, hit) -> if(size(spans) > 0 and hit.pos <= spans[size(spans) - 1].end,
            concat(slice(spans, 1, size(spans) - 1), array(named_struct(
                'start', spans[size(spans) - 1].start, 'end', greatest(hit.end, spans[size(spans) - 1].end)))),
            concat(spans, array(named_struct('start', hit.pos, 'end', hit.end)))))"""
    spans = matches.groupBy("_key").agg(F.expr(merge).alias("spans"))
    items = (
        matches.select("_key", "window").distinct().join(windows.select("window", "item_id"), "window")
        .groupBy("_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        counted.join(spans, "_key", "left").join(items, "_key", "left")
        .selectExpr("_key", "doc_id", "n_words", "coalesce(spans, array()) as spans", "coalesce(item_ids, array()) as item_ids")
    )


@reserves("_key")
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark."""
    keyed = _with_key(docs)
    hits = _scan(keyed, benchmark, window_words).where("size(spans) > 0").select("_key")
    return keyed.join(hits, "_key", "left_anti").select(docs.columns)


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the words inside benchmark windows, and the separators after them, cut from their texts."""
    keyed = _with_key(docs)
    hits = _scan(keyed, benchmark, window_words).where("size(spans) > 0")
    hits = hits.select("_key", F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    word = SEPARATORS.replace("[", "[^", 1)
    rest = F.filter(
        F.regexp_extract_all("text", F.lit(f"{word}(?:{SEPARATORS})?"), F.lit(0)),
        lambda _, i: ~F.exists("_spans", lambda s: (s["start"] <= i) & (i < s["end"])),
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(rest, ""))
    return keyed.join(hits, "_key", "left").withColumn("text", text).select(docs.columns)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all ``documents``: words hit, and which items."""
    hits = scan_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
