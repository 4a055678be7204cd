"""What each filter of a chain removes, for every order in which the filters could run.

Spark reduces the documents to a few rows for each part of the corpus: how many of them fail which
filters together. From these a decision diagram is built, whose levels are the filters in running
order and whose ends hold counts. The path on which every filter is passed then gives the steps:
what branches off it is removed there. One order follows from another by swapping two neighbouring
levels, which rebuilds only the nodes at and above them, so all orders cost little more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import cut_lineage
from paysift.sources.tables import table

Counts = tuple[int, ...]

#: Parts whose rows are put out together.
PARTS_AT_ONCE = 64
_SPACE = r"[\x20\x09-\x0D]+"


class Diagram:
    """A decision diagram over filters: a node is its (passed, failed) branches, and equal nodes are one.

    ``counts`` maps failure masks, with bit k set for documents that fail filter k, to counts.
    """

    def __init__(self, n_filters: int, counts: dict[int, Counts]):
        self.order = list(range(n_filters))
        self.branches: list[tuple[int, int]] = []
        self.weight: list[Counts] = []
        self._ids: dict = {}
        nothing = (0,) * len(next(iter(counts.values())))

        def build(level: int, mask: int) -> int:
            if level == n_filters:
                found = counts.get(mask, nothing)
                return self._one(("end", found), (-1, -1), found)
            return self._node(build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def _one(self, key, branches: tuple[int, int], weight: Counts) -> int:
        if key not in self._ids:
            self._ids[key] = len(self.branches)
            self.branches.append(branches)
            self.weight.append(weight)
        return self._ids[key]

    def _node(self, passed: int, failed: int) -> int:
        weight = tuple(a + b for a, b in zip(self.weight[passed], self.weight[failed]))
        return self._one((passed, failed), (passed, failed), weight)

    def swap(self, level: int) -> None:
        """Exchange the filters of this level and the next."""
        def rebuilt(node: int, above: int) -> int:
            passed, failed = self.branches[node]
            if above:
                return self._node(rebuilt(passed, above - 1), rebuilt(failed, above - 1))
            (both, second), (first, neither) = self.branches[passed], self.branches[failed]
            return self._node(self._node(both, first), self._node(second, neither))

        self.root = rebuilt(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """(filter, kept, removed) along the path on which all filters are passed."""
        node = self.root
        for of in self.order:
            node, failed = self.branches[node]
            yield of, self.weight[node], self.weight[failed]


def level_swaps(n: int) -> Iterator[int]:
    """Levels to swap with their next one, one after another, to see each order of ``n`` filters once."""
    if n < 2:
        return
    inner = level_swaps(n - 1)
    down = True
    while True:  # the last filter travels through all places between two changes of the others
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        at = next(inner, None)
        if at is None:
            return
        yield at + 1 if down else at
        down = not down


def audited_orders(names: str, counts: dict[int, Counts]) -> list[tuple]:
    """A row for each order and step: order, step, kept, removed, redundant, unique_fails, lost measures, shapley.

    The first count of each mask is the number of documents, the others are what should not be lost.
    """
    n = len(names)
    fails = [sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k in range(n)]
    alone = [counts[1 << k][0] if 1 << k in counts else 0 for k in range(n)]
    shapley, rows = [0] * n, []
    diagram = Diagram(n, counts)
    swaps = level_swaps(n)
    while True:
        order = "".join(names[k] for k in diagram.order)
        for step, (of, kept, removed) in enumerate(diagram.steps(), 1):
            shapley[of] += removed[0]
            rows.append((of, order, step, kept[0], removed[0], fails[of] - removed[0], alone[of], *removed[1:]))
        at = next(swaps, None)
        if at is None:
            return [(*row, shapley[of]) for of, *row in rows]
        diagram.swap(at)


def filter_orders(masks: DataFrame, names: str, measures: list[str]) -> DataFrame:
    """The steps of all orders of the filters ``names`` (one letter each), for every part.

    ``masks`` has one row per document, or per group of equal ones: ``part``, ``mask`` (int, bit k
    set if filter k fails), ``documents`` (how many) and the ``measures``, counts of documents that
    should not be lost. A null part counts as the empty string, null counts as 0. Returns part,
    filter_order, step, kept, removed, redundant (fails, but was removed earlier), unique_fails
    (fails no other filter), a column ``<measure>_lost`` each, and shapley: what the filter removes,
    summed over all orders. An empty table gives no rows. Up to seven filters are sensible, as
    every order is put out.
    """
    counted = ["documents", *measures]
    sums = masks.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask") \
                .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counted))
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("mask", *counted)).alias("masks"))  # one entry per mask
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in measures), "shapley"]
    kinds = ["string", "int"] + ["long"] * (len(columns) - 2)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS_AT_ONCE):
                rows = []
                for part in batch.slice(at, PARTS_AT_ONCE).to_pylist():
                    counts = {m["mask"]: tuple(m[c] for c in counted) for m in part["masks"]}
                    rows += [(part["part"], *row) for row in audited_orders(names, counts)]
                types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * (len(columns) - 2)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", *columns])

    return parts.mapInArrow(audit, "part string, " + ", ".join(map(" ".join, zip(columns, kinds))))


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, documents, good and toxic: the failures of five usual filters, counted for equal rows.

    A: under 200 words. B: less than half of the words are distinct. C: over 2% of the characters
    are A-Z. D: holds one of ``#$%&*|``. E: a document with a smaller doc_id has the same text.
    Words are runs of characters other than ASCII white space. Null texts count as empty. A document
    without doc_id fails E only if one with a doc_id has its text, has no labels, and makes no
    other one fail. Rows with the same doc_id and text are no repetition of each other; if a doc_id
    has several labels, it is good or toxic if any says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", _SPACE, -1), "")
    fails = [F.size("words") < 200, 2 * F.size(F.array_distinct("words")) < F.size("words"),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    mask = sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))
    read = docs.select("doc_id", F.col("source").cast("string").alias("part"), text.alias("text")).withColumn("words", words)
    read = cut_lineage(read.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "masks")
    first = read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    good = lambda c: F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(good("quality"), good("toxic"))
    repeats = F.when(F.coalesce("doc_id", F.col("first") + 1) > F.col("first"), 1 << len(fails)).otherwise(0)
    return read.join(first, "digest", "left").join(known, "doc_id", "left") \
               .groupBy("part", (F.col("mask") + repeats).alias("mask")) \
               .agg(F.count("*").alias("documents"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps of all 120 orders of the five filters, for every source of the documents table."""
    masks = failure_masks(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return filter_orders(masks, "ABCDE", ["good", "toxic"])
