"""Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

Records are the leaves. Within each group, such as a source, they are put in
order; every ``FAN_OUT`` neighbours share a parent, and so on up to one node for
the group. The groups are the leaves of a last tree, whose top is the root.

A record's rank, written with base ``FAN_OUT``, is its way down the tree. The
ranks are cut into blocks of ``DIGITS`` digits. Inside a block, grouping takes
one digit away after another and nests the children in their parent, so a block
is one row of bounded size. The tops of the blocks are the records of the tier
above. On the way back the steps to the root meet each block in a grouping, and
the nested children are transformed into records with their proofs and exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.plans.storage import cut_lineage

FAN_OUT = 16
#: Digits of the ranks in one block: it holds up to 4,096 records.
DIGITS = 3
BLOCK = FAN_OUT**DIGITS


def record_digest(fields: Iterable[Column | str]) -> Column:
    """SHA-256 of a record: each field as its length in UTF-8 bytes, a colon and its value; null is ``-``."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by the steps of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, node, item) with ``rank`` from 0 in their tree, and ``size``, the number of rows of the tree.

    Rows are range-partitioned, so a tree of any size spreads over many tasks.
    What is added to a row's position comes from one small row for each tree and
    partition.
    """
    placed = cut_lineage(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
    )
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("tree", "part")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select(
            F.struct("tree").alias("shift_tree"),
            F.col("part").alias("shift_part"),
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(Window.partitionBy("tree")).alias("size"),
        )
    )
    same = (F.struct("tree") == F.col("shift_tree")) & (F.col("part") == F.col("shift_part"))
    return placed.join(shifts, same).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "size", "node", "item")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, node, item): one row for each block, its records nested in ``item`` by their digits."""
    digits = [F.floor(F.col("rank") / FAN_OUT**k % FAN_OUT).cast("int").alias(f"digit{k}") for k in range(DIGITS)]
    rows = nodes.select("tree", F.floor(F.col("rank") / BLOCK).alias("block"), "size", *digits, "node", "item")
    rows = rows.repartition("tree", "block")
    for k in range(DIGITS):
        # A level with one node is the top already; it is passed on as it is.
        is_top = F.col("size") <= FAN_OUT**k
        children = F.sort_array(F.collect_list(F.struct(f"digit{k}", "node", "item")))
        joined = F.array_join(F.col("item.node"), "")
        rows = (
            rows.groupBy("tree", "block", "size", *(f"digit{j}" for j in range(k + 1, DIGITS)))
            .agg(children.alias("item"))
            .withColumn("node", F.when(is_top, F.col("item")[0]["node"]).otherwise(F.sha2(joined, 256)))
        )
    return rows


def _child(own: Column, at: Column, level: int) -> Column:
    """One of the nodes in ``item``, the node's number ``at`` being the next digit of its rank."""
    before = F.array_join(F.slice("item.node", F.lit(1), at), "")
    after = F.array_join(F.slice("item.node", at + 2, F.lit(FAN_OUT)), "")
    step = F.array(F.struct(before.alias("before"), after.alias("after")))
    return F.struct(
        (F.col("rank") * FAN_OUT + at).alias("rank"),
        own["node"].alias("node"),
        own["item"].alias("item"),
        F.when(F.col("size") <= FAN_OUT**level, F.col("proof")).otherwise(F.concat(step, "proof")).alias("proof"),
    )


def _at_level(level: int) -> Callable[[Column, Column], Column]:
    return lambda own, at: _child(own, at, level)


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, rank, node, item, top, proof) of the records in ``blocks``.

    ``above`` (tree, rank, top, proof) says for each block, by its rank, what it
    belongs to and which steps lead from it to the root.
    """
    own = blocks.select("tree", "block", "size", "item")
    steps = above.select("tree", F.col("rank").alias("block"), "top", "proof")
    rows = own.unionByName(steps, allowMissingColumns=True).groupBy("tree", "block").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("size", "item", "top", "proof"))
    )
    rows = rows.withColumnRenamed("block", "rank")
    for level in reversed(range(DIGITS)):
        children = F.transform("item", _at_level(level))
        rows = rows.select("tree", "size", "top", F.explode(children).alias("child"))
        rows = rows.select("tree", "size", "top", "child.*")
    return rows.drop("size")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of ``nodes``, then the blocks of their tops, and so on until each tree has one block."""
    tiers = []
    while True:
        blocks = cut_lineage(_rolled_up(nodes))
        tiers.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return tiers
        nodes = blocks.select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.lit(0).alias("item")
        )


def merkle_manifest(
    docs: DataFrame,
    fields: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
    group_column: str = "source",
    keep: Iterable[str] = (),
) -> DataFrame:
    """(id, group, leaf, subroot, root, proof, then the columns of ``keep``) of every row of ``docs``.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` the top of its
    group and ``root`` that of the dataset. ``proof`` lists, from the leaf to the
    root, the digests that stand ``before`` and ``after`` the own one among the
    children of each node; :func:`folded` leads from the leaf to the root by it.

    Rows of a group are in the order of their ids, null first, and equal ids in
    the order of their leaves, so the root doesn't depend on how the table is
    stored. Null groups form one group, which comes first. Other columns are not
    read, and an empty table gives no rows.
    """
    keep = list(keep)
    leaves = docs.select(
        F.col(group_column).cast("string").alias("tree"),
        record_digest(fields).alias("node"),
        F.struct(F.col(id_column).alias("id"), F.struct(F.lit(0), *keep).alias("kept")).alias("item"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = cut_lineage(leaves.withColumn("id", F.col("item.id")))
    tiers = _tiers(_ranked(leaves, ["id", "node", "row"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), "node", F.struct("tree").alias("item"), F.col("tree").alias("name"))
    root_tiers = _tiers(_ranked(subroots, ["name"]))
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    above = root_tiers[-1].select("tree", F.col("block").alias("rank"), F.col("node").alias("top"), no_steps.alias("proof"))
    for blocks in reversed(root_tiers):
        above = _opened(blocks, above)
    tops = F.struct(F.col("node").alias("subroot"), F.col("top").alias("root"))
    above = above.select("item.tree", F.lit(0).cast("bigint").alias("rank"), tops.alias("top"), "proof")
    for blocks in reversed(tiers):
        above = _opened(blocks, above)
    return above.select(
        F.col("item.id").alias(id_column),
        F.col("tree").alias(group_column),
        F.col("node").alias("leaf"),
        "top.subroot",
        "top.root",
        "proof",
        *(F.col("item.kept")[name].alias(name) for name in keep),
    )
