"""Assign documents to the shards of a region / rack / shard tree by weighted hash draws.

A document descends the tree.  At each node every child draws ``ln(u) / weight`` with ``u`` hashed
from the document's id and the child's place, and the highest draw wins.  A child is thus chosen in
proportion to its weight, and a changed weight moves documents only into or out of that child's
subtree.  Two clusters that know the same tree place a document alike without talking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

#: Weights of shards, by region and rack.  Shards are numbered through in this order.
Tree = tuple[tuple[tuple[float, ...], ...], ...]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree whose shards all weigh the same."""
    return (((1.0,) * shards,) * racks,) * regions


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """One more shard, in a region of its own.

    No weight of the present tree changes, so documents move into the new shard and nowhere else.
    A shard added to a present rack would also raise the weights above it, and some of the documents
    drawn there would settle in its neighbours.
    """
    return (*tree, ((weight,),))


def _draw(key: str, place: list[Column], weights: list[Column]) -> Column:
    """Index of the child with the highest draw; children that weigh nothing draw nothing."""
    draws = []
    for i, weight in enumerate(weights):
        u = (F.xxhash64(F.col(key), *place, F.lit(i)).bitwiseAND(F.lit((1 << 53) - 1)) + 0.5) / float(1 << 53)
        draws.append(F.struct(F.when(weight > 0, F.ln(u) / weight).alias("draw"), F.lit(i).alias("child")))
    return F.array_max(F.array(*draws)).child


def _table(rows: list[list[float]], *index: Column) -> list[Column]:
    """For each child position, its weight at the node that ``index`` names (0 where it has fewer)."""
    width = max(map(len, rows))
    return [
        F.element_at(F.array(*(F.lit(float(r[i]) if i < len(r) else 0.0) for r in rows)), index[0] + 1)
        for i in range(width)
    ]


def place(rows: DataFrame, key: str, tree: Tree, prefix: str = "") -> DataFrame:
    """``rows`` with columns region, rack and shard (ints; names begin with ``prefix``).

    Rows with equal keys share a shard; rows without a key count as having one and the same key.
    """
    region, rack, shard = (prefix + x for x in ("region", "rack", "shard"))
    racks = [(i, j) for i, r in enumerate(tree) for j in range(len(r))]
    first_rack = [sum(len(r) for r in tree[:i]) for i in range(len(tree))]
    first_shard = [sum(len(tree[a][b]) for a, b in racks[:k]) for k in range(len(racks))]
    out = rows.withColumn(region, _draw(key, [F.lit("region")], [F.lit(float(sum(map(sum, r)))) for r in tree]))
    out = out.withColumn(rack, _draw(key, [F.lit("rack"), F.col(region)], _table([[sum(k) for k in r] for r in tree], F.col(region))))
    node = F.element_at(F.array(*map(F.lit, first_rack)), F.col(region) + 1) + F.col(rack)
    leaf = _draw(key, [F.lit("shard"), node], _table([list(tree[i][j]) for i, j in racks], node))
    return out.withColumn(shard, F.element_at(F.array(*map(F.lit, first_shard)), node + 1) + leaf)


def number_within(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``, in column ``name``.

    The rows are written out once, which fixes the partition each lies in.  Rows are numbered within
    a group and partition, and start where the partitions before them end.  No task ever holds a
    whole group, however large it is.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    fixed = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = fixed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order))
    return (
        fixed.withColumn("_own", own).join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_own") - 1).drop("_part", "_own", "_start")
    )


def shard_documents(documents: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Where each document goes: its shard and slot now, and its shard once the tree has ``grown``.

    Returns doc_id, size (UTF-8 bytes of the text and 1 for its end; 1 for a null text), text_crc32
    (0 for a null text), law (``key``: the id and the tree decide), shard, slot (gapless from 0 in
    each shard), grown_shard, region and rack.  Repeated rows stay together but get slots of their
    own; an empty table gives an empty result; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = place(place(rows, "doc_id", tree), "doc_id", grown, "grown_")
    return number_within(rows, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 even shards in 2 regions of 2 racks, and where one more shard moves them."""
    tree = even_tree(2, 2, 4)
    return shard_documents(read_table(spark, data_dir, "documents"), tree, with_new_region(tree))
