"""Connected components of large graphs with DataFrame joins.

Alternates two star operations until the edge set stops changing. The large star links a
node's larger neighbours to the smallest node it knows; the small star links its smaller
neighbours, and the node itself, to that smallest one. Both keep the components intact and
together they shorten any path fast: the number of rounds grows with the logarithm of its
length, whatever the order of the ids along it. What remains is a star per component, with
the smallest id in its centre.

The smallest neighbour comes from an aggregation with map-side combining and is joined back
to the edges, so adaptive execution can split a node with very many edges. Each round's edges
are written to the shared work folder: lineage stays one round long, and the tables of
earlier rounds are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import cut_lineage, release


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger id (src) to the smaller one (dst)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("least"))
    return both.join(smallest, "src").where(F.col("dst") > F.col("src")) \
               .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(smallest, "src").where(F.col("dst") > F.col("least")) \
                 .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(smallest.withColumnRenamed("least", "dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(id, component): each node with the smallest id of its connected component.

    ``edges`` has columns src and dst of one comparable type (undirected; direction,
    duplicates and self-loops do not matter, edges with a null end are ignored). ``nodes``
    (column id) adds isolated nodes.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())
    if nodes is not None:
        ids = ids.unionByName(nodes.select("id"))
    stars = cut_lineage(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
                        "components")
    before, state = None, _state(stars)
    while state != before:
        earlier, before = stars, state
        stars = cut_lineage(_small_star(_large_star(stars)), "components")
        state = _state(stars)
        release(earlier)
    return ids.distinct().join(stars.select(F.col("src").alias("id"), "dst"), "id", "left") \
              .select("id", F.coalesce("dst", "id").alias("component"))
