"""Near-duplicate documents by n-gram Jaccard similarity, with a grouped prefix join.

Two sets as similar as asked must share one of their rarest shingles (the prefix), so only
documents with a common prefix shingle are ever compared. Three things keep that small:

* Documents of equal size and prefix collapse into one group, and only groups meet in the join.
* Shingles are ordered by how often they occur. The counts cover every document and are kept
  in a table of fixed size, indexed by hash, which every task gets; any order gives right
  results, and this one keeps passages that many documents share out of the prefixes.
* Only components are asked for, not pairs. First every group meets the most typical one among
  those with the same prefix shingle; then only pairs that would still join different
  components count. A family of thousands of copies costs a comparison each, not one for
  every pair.
* Those pairs must pass a filter inside the join. A set's parities say, for each of 512 hash
  classes, whether it holds an odd number of shingles of that class. Two sets differ in at least
  as many shingles as parities, so pairs with too many different parities are never written.
  It is a bound, not an estimate: no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.rows import with_ids
from paysift.llm.text import HELD_BYTES, Words, mix, slices, windows, words
from paysift.operators.graph import connected_components
from paysift.session import cut_lineage, release
from paysift.sources.tables import table

#: Entries of the table of shingle counts.
COUNTERS = 1 << 18

#: 64-bit numbers that hold a set's parities.
PARITY_WORDS = 8


def _by_text(text: np.ndarray, n_texts: int) -> np.ndarray:
    """Positions sorted by text, otherwise in their order (numbers of 16 bits are sorted in linear time)."""
    return np.argsort(text.astype(np.uint16) if n_texts <= 1 << 16 else text, kind="stable")


def _shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles; a text of fewer words is one shingle."""
    at, code = windows(found, size)
    text = found.text[at]
    length = np.bincount(found.text, minlength=found.n_texts)
    first = np.cumsum(length) - length
    short = np.flatnonzero((length > 0) & (length < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = length[short] > k
        whole[there] = mix(whole[there] * np.uint64(31) + found.hash[first[short[there]] + k] + np.uint64(k))
    text, code = np.concatenate([text, short]), np.concatenate([code, whole])
    order = np.argsort(code)
    order = order[_by_text(text[order], found.n_texts)]
    text, code = text[order], code[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    return text[new], code[new]


def _occurrences(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each hash class are, on a logarithmic scale of 16 bits; covers all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, most=HELD_BYTES):
            _, code = _shingles(words(batch.column("text"), lower=True), size)
            total += np.bincount((code >> np.uint64(46)).astype(np.int64), minlength=COUNTERS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "n"])

    total = np.zeros(COUNTERS, np.int64)
    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    return np.round(1000 * np.log2(1 + total)).astype(np.uint16)


def _parities(text: np.ndarray, code: np.ndarray, n_texts: int) -> pa.Array:
    """For each text, which hash classes hold an odd number of its shingles, as 64-bit numbers."""
    width = 64 * PARITY_WORDS
    odd = np.bincount(text * width + (code % np.uint64(width)).astype(np.int64), minlength=n_texts * width) & 1
    packed = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(n_texts + 1, dtype=np.int32) * PARITY_WORDS, pa.array(packed))


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a hash of the whole set, its parities, how common its shingles are, the prefix."""
    occurrences = docs.sparkSession.sparkContext.broadcast(_occurrences(docs, size))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=HELD_BYTES):
            text, code = _shingles(words(batch.column("text"), lower=True), size)
            n = np.bincount(text, minlength=batch.num_rows)
            first = np.cumsum(n) - n
            whole = np.zeros(batch.num_rows, np.uint64)
            if len(text):
                whole[n > 0] = np.add.reduceat(mix(code), first[n > 0])
            often = occurrences.value[(code >> np.uint64(46)).astype(np.int64)]
            common = np.bincount(text, often, batch.num_rows) / np.maximum(n, 1)
            order = np.argsort(often, kind="stable")
            order = order[_by_text(text[order], batch.num_rows)]
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            head = np.arange(len(text)) - first[text] < length[text]
            prefix = (code[order][head] >> np.uint64(16)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(mix(whole).view(np.int64)),
                 _parities(text, code, batch.num_rows), pa.array(common),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix))],
                ["doc_id", "n", "content", "parity", "common", "prefix"])

    return docs.mapInArrow(sketch, "doc_id long, n long, content long, parity array<long>, common double, prefix array<long>")


def _may_link(percent: int) -> Column:
    """Whether sets a and b can be as similar as asked, by their sizes and parities.

    ``ones_*`` and ``any_*`` hold the parities that are odd in all and in some sets of a group.
    """
    differ = sum((F.bit_count(F.col(f"ones_{x}")[k].bitwiseAND(F.bitwise_not(F.col(f"any_{y}")[k])))
                  for k in range(PARITY_WORDS) for x, y in ("ab", "ba")), F.lit(0))
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        & ((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def _sided(df: DataFrame, side: str, *shared: str) -> DataFrame:
    return df.select(*(F.col(c).alias(c if c in shared else f"{c}_{side}") for c in df.columns))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (src, dst) pairs whose whole texts are as similar as asked."""
    pairs = cut_lineage(pairs, "pairs")
    ids = cut_lineage(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "ids")
    texts = cut_lineage(with_ids(docs, ids), "texts")
    both = pairs.join(texts.toDF("src", "text"), "src").join(texts.toDF("dst", "other"), "dst")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", "other", most=HELD_BYTES):
            sides = [_shingles(words(batch.column(x), lower=True), size) for x in ("text", "other")]
            row, code = (np.concatenate(x) for x in zip(*sides, strict=True))
            order = np.lexsort((code, row))
            row, code = row[order], code[order]
            same = (row[1:] == row[:-1]) & (code[1:] == code[:-1])
            common = np.bincount(row[1:][same], minlength=batch.num_rows)
            union = np.bincount(row, minlength=batch.num_rows) - common
            good = pa.array((100 * common >= percent * union) & (common > 0))
            yield pa.RecordBatch.from_arrays([batch.column("src").filter(good), batch.column("dst").filter(good)],
                                             ["src", "dst"])

    links = cut_lineage(both.select("src", "dst", "text", "other").mapInArrow(compare, "src long, dst long"), "links")
    for used in (pairs, ids, texts):
        release(used)
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
    document's set holds its distinct shingles of ``size`` words; one of fewer words is a
    single shingle. Two documents are linked when their sets' intersection is at least
    ``percent`` of their union, and ``component_id`` is the smallest doc_id that links reach.
    Null, empty and blank texts have no shingles and are linked with nothing. Rows with the
    same doc_id count as one document; a row without doc_id is returned without component_id
    unless another document has the same set. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(_sketches(docs, size, percent), "sketches")
    # One member for each distinct set, one group for all members with the same size and prefix.
    filled = sketches.where("n > 0 and doc_id is not null")
    members = filled.groupBy("content", "n", F.xxhash64("n", "prefix").alias("key")) \
                    .agg(F.min("doc_id").alias("doc_id"), F.first("parity").alias("parity"), F.first("common").alias("common"))
    members = cut_lineage(members, "members")
    groups = members.groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"), F.max("common").alias("common"),
                                             F.min_by("parity", "doc_id").alias("parity"))
    prefixes = filled.select("doc_id", "n", "prefix").join(groups.drop("n", "parity"), "doc_id") \
                     .select("key", "n", "common", F.explode("prefix").alias("shingle"))
    lists = prefixes.groupBy("shingle").agg(F.max(F.struct("common", "n", "key")).alias("hub"), F.count("*").alias("met")) \
                    .where("met > 1")
    met = cut_lineage(prefixes.join(lists, "shingle").select("shingle", "key", "n", "hub"), "met")

    first = groups.select("key", "n", "doc_id", F.col("parity").alias("ones"), F.col("parity").alias("any"))
    alike = f"100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)"
    to_hub = met.where(f"key != hub.key and {alike}").select(F.col("key").alias("key_a"), F.col("hub.key").alias("key_b")).distinct()
    star = to_hub.join(_sided(first, "a"), "key_a").join(_sided(first, "b"), "key_b").where(_may_link(percent)) \
                 .select(F.col("doc_id_a").alias("src"), F.col("doc_id_b").alias("dst"))
    inside = members.join(groups.select("key", F.col("doc_id").alias("dst")), "key").where("doc_id != dst") \
                    .select(F.col("doc_id").alias("src"), "dst")
    links = _verified(star.unionByName(inside), docs, size, percent)

    # Group pairs that would still join two components, then their members.
    found = cut_lineage(connected_components(links, members.select(F.col("doc_id").alias("id"))), "found")
    placed = cut_lineage(members.join(found.withColumnRenamed("id", "doc_id"), "doc_id")
                         .select("key", "n", "doc_id", "component", F.col("parity").alias("ones"), F.col("parity").alias("any")), "placed")
    over = lambda how, c: F.array(*(how(F.col(c)[k]) for k in range(PARITY_WORDS))).alias(c)
    spans = placed.groupBy("key", "n").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           over(F.bit_and, "ones"), over(F.bit_or, "any"))
    postings = met.select("shingle", "key").join(spans, "key")
    open_lists = postings.groupBy("shingle").agg(F.min("low").alias("a"), F.max("high").alias("b")).where("a != b")
    postings = cut_lineage(postings.join(open_lists.select("shingle"), "shingle"), "postings")
    across = _sided(postings, "a", "shingle").join(_sided(postings, "b", "shingle"), "shingle") \
        .where((F.col("key_a") < F.col("key_b")) & (F.least("low_a", "low_b") < F.greatest("high_a", "high_b")) & _may_link(percent))
    rest = lambda n: F.ceil(F.col(n) * percent / 100) - 1  # shingles behind the prefix
    most = F.count("*") + F.greatest(rest("n_a"), rest("n_b"))  # that two sets can have in common
    across = across.groupBy("key_a", "key_b", "n_a", "n_b").agg(most.alias("most")) \
                   .where((100 + percent) * F.col("most") >= percent * (F.col("n_a") + F.col("n_b")))
    within = spans.where("low < high").select(F.col("key").alias("key_a"), F.col("key").alias("key_b"))
    pairs = across.select("key_a", "key_b").unionByName(within) \
                  .join(_sided(placed, "a"), "key_a").join(_sided(placed, "b"), "key_b") \
                  .where((F.col("component_a") != F.col("component_b")) & _may_link(percent)) \
                  .where("key_a < key_b or doc_id_a < doc_id_b") \
                  .select(F.col("doc_id_a").alias("src"), F.col("doc_id_b").alias("dst"))
    more = _verified(pairs, docs, size, percent)
    joined = more.join(found.toDF("src", "a"), "src").join(found.toDF("dst", "b"), "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    merged = cut_lineage(connected_components(joined), "merged")
    component = found.join(merged.toDF("component", "merged"), "component", "left") \
                     .select(F.col("id").alias("first"), F.coalesce("merged", "component").alias("component_id"))
    reached = members.select("content", "n", F.col("doc_id").alias("first")).join(component, "first").drop("first")
    result = sketches.join(reached, ["content", "n"], "left") \
                     .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    for used in (met, placed, postings, links, more):
        release(used)
    return result


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the smallest id among their near-duplicates: four-word shingles, 85% in common."""
    return near_duplicates(table(spark, base_dir, "documents"), size=4, percent=85)
