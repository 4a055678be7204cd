"""Find and remove benchmark passages in training documents.

The benchmark's passages of normalised words form hash sets that every task gets by broadcast.
A first scan looks up only every seventh run of seven words: whatever 13-word window stands in a
document, one such run lies inside it, so no hit is missed. Documents with such a run, a few, then
have all of their windows looked up as whole strings, which makes hits exact. All of it runs as
built-in column functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.rows import document_key, with_ids, without_documents
from paysift.session import cut_lineage
from paysift.sources.tables import table

#: A word: digits, ASCII letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Most benchmark windows that are broadcast, about 300 MB; a larger set is joined by a shuffle.
BROADCAST_WINDOWS = 1 << 21


def _words(text: Column) -> Column:
    """Words with A-Z lower-cased; the built-in ``lower`` does just that to pure ASCII."""
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(low, F.lit(WORD), F.lit(0))


def _windows(words: Column, size: int, step: int = 1) -> Column:
    """Every ``step``-th run of ``size`` consecutive words, each as one string."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1), F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, size), " "))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """(doc_id, start, length, item_id): each occurrence of a benchmark window, start counted in words from 0."""
    items = benchmark.select("item_id", _words(F.col("text").cast("string")).alias("words")).where(F.size("words") > 0)
    windows = items.select("item_id", F.least(F.size("words"), F.lit(size)).alias("length"),
                           F.explode(F.when(F.size("words") < size, F.array(F.array_join("words", " ")))
                                      .otherwise(_windows(F.col("words"), size))).alias("window")).distinct()
    windows = cut_lineage(windows, "windows")
    lengths = {r[0]: r[1] for r in windows.groupBy("length").count().collect()}
    checked = lambda df, n: F.broadcast(df) if n <= BROADCAST_WINDOWS else df
    known = checked(windows, sum(lengths.values()))
    texts = docs.select("doc_id", _words(F.col("text").cast("string")).alias("words"))
    suspects, step = None, {n: (n + 1) // 2 for n in lengths}
    for length, count in sorted(lengths.items()):
        run = length - step[length] + 1
        runs = windows.where(F.col("length") == length) \
                      .select(F.explode(_windows(F.split("window", " "), run)).alias("run")).distinct()
        found = texts.select("doc_id", F.explode(_windows(F.col("words"), run, step[length])).alias("run")) \
                     .join(checked(runs, count * step[length]), "run", "left_semi").select("doc_id")
        suspects = found if suspects is None else suspects.unionByName(found)
    if suspects is None:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("item_id")).limit(0)
    texts = with_ids(docs.select("doc_id", "text"), cut_lineage(suspects.distinct(), "suspects")) \
        .select("doc_id", _words(F.col("text").cast("string")).alias("words"))
    hits = None
    for length in sorted(lengths):
        found = texts.select("doc_id", F.posexplode(_windows(F.col("words"), length)).alias("start", "window")) \
                     .join(known.where(F.col("length") == length), "window").select("doc_id", "start", "length", "item_id")
        hits = found if hits is None else hits.unionByName(found)
    return hits


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (ids as strings, sorted), spans, contaminated and its key.

    A window is ``size`` consecutive words of a benchmark item; an item of fewer words is one
    window. Document words inside any occurrence of a window are hit, ``spans`` lists the
    occurrences as (start, length) in words, and a document is contaminated when at least
    ``percent`` of its words are hit, and not none. Null, empty and wordless texts have no
    words and are clean; so is everything when the benchmark is empty. Rows with the same
    doc_id share their hits, rows without doc_id go by their text; other columns are not read.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("document", document_key())
    span = F.struct("start", "length")
    found = benchmark_hits(docs.select(F.col("document").alias("doc_id"), "text"), benchmark, size).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    end = lambda s: s["start"] + s["length"]
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda seen, s: F.struct(
        (seen["n"] + F.greatest(F.lit(0), end(s) - F.greatest(seen["upto"], s["start"]))).alias("n"),
        F.greatest(seen["upto"], end(s)).alias("upto")))["n"]
    found = found.select(F.col("doc_id").alias("hit_id"), "spans", "items", covered.cast("long").alias("n_hit"))
    counted = docs.select("doc_id", "document", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, F.col("document") == F.col("hit_id"), "left") \
                  .select("doc_id", "document", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans") \
                  .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """The documents, as given, that are not contaminated."""
    return without_documents(docs, contamination(docs, benchmark, size, percent).where("contaminated").select("document"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """All documents, with the words that any benchmark window covers cut out of their texts."""
    spans = contamination(docs, benchmark, size).where("spans is not null").dropDuplicates(["document"]) \
        .select(F.struct("document", "spans").alias("_hit"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?:^{BETWEEN}*)?{WORD}{BETWEEN}*"), F.lit(0))  # word by word
    clean = F.filter(pieces, lambda piece, at: ~F.exists("_hit.spans", lambda s: (at >= s["start"]) & (at < s["start"] + s["length"])))
    text = F.when(F.col("_hit").isNull(), F.col("text")).otherwise(F.array_join(clean, ""))
    return docs.join(spans, document_key() == F.col("_hit.document"), "left") \
               .select(*((text if c == "text" else docs[f"`{c}`"]).alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their share of words that also stand in the benchmark, 13 in a row."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
