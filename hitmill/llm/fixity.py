"""Audit web archive replicas with Merkle trees.

The leaves of an archive's tree are its records. A level 1 node hashes the records that start in
one offset range, and each higher node hashes a fixed number of adjacent ranges. Nodes are keyed by
byte offset rather than record index, so a corrupted record does not affect the rest of the tree.

A tree is stored as a table that is much smaller than its archives. Build it where the replica is
hosted, persist it, and compare it with the tree of another replica or with an earlier snapshot of
the same replica.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.llm.warc import WHOLE_FILE_BYTES, read_warc
from hitmill.operators.running import add_prefix_max, add_prefix_sum
from hitmill.sources.scratch import materialize

# Ranges span 32 KB and the fan-out is 16, except that the root has one child per 128 MB of file.
RANGE_BITS = 15
FAN_OUT_BITS = 4
ROOT_LEVEL = 5

# The child of the root that contains a leaf. Partitioning by it bounds the leaves per shuffle key.
_BLOCK_EXPR = (
    f"shiftright(node, {RANGE_BITS + (ROOT_LEVEL - 2) * FAN_OUT_BITS}) AS block"
)
_PARENT_NODE_EXPR = f"""IF(
    level < {ROOT_LEVEL - 1}, shiftright(node, IF(level = 0, {RANGE_BITS}, {FAN_OUT_BITS})), 0
)"""


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Build and materialize a Merkle tree for each archive in the output of ``read_warc``.

    Returns ``archive, level, node, digest``. At level 0, ``node`` is the record's offset and
    ``record`` holds its metadata. A single shuffle covers all levels below the roots and
    distributes a large archive across many tasks.
    """
    record_expr = "struct(length, readable, record_id, target_uri) AS record"
    leaves = materialize(
        records.selectExpr(
            "archive", "0 AS level", "offset AS node", "digest", record_expr
        ),
        "leaves",
    )
    # Each node accumulates the internal nodes of its subtree, so each level is hashed only once.
    current_node = F.array(F.struct("level", "node", "digest"))
    nodes = (
        leaves.drop("record")
        .selectExpr("*", _BLOCK_EXPR)
        .repartition("archive", "block")
    )
    nodes = nodes.withColumn("subtree", F.slice(current_node, 1, 0))
    for level in range(1, ROOT_LEVEL):
        nodes = (
            nodes.groupBy("archive", "block", F.expr(f"{_PARENT_NODE_EXPR} AS parent"))
            .agg(
                _hash_children(level),
                F.expr("flatten(collect_list(subtree)) AS subtree"),
            )
            .withColumns({"level": F.lit(level), "node": F.col("parent")})
            .withColumn("subtree", F.concat("subtree", current_node))
        )
    branches = materialize(nodes.selectExpr("archive", "inline(subtree)"), "branches")
    roots = (
        branches.filter(F.col("level") == ROOT_LEVEL - 1)
        .groupBy("archive")
        .agg(_hash_children(ROOT_LEVEL))
        .selectExpr("archive", f"{ROOT_LEVEL} AS level", "0L AS node", "digest")
    )
    return leaves.unionByName(
        branches.union(materialize(roots, "roots")), allowMissingColumns=True
    )


def compare_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Diff two sets of Merkle trees from the roots down, visiting only mismatched branches.

    Returns ``archive, finding, offset, length, record_id, target_uri, replica_offset``. An archive
    whose roots match has a single ``intact`` finding. Otherwise, each mismatched primary record is

    - ``moved`` if the replica has the same bytes at a different offset,
    - ``altered`` if the replica has a different record with the same id,
    - ``damaged`` if the replica has unreadable bytes at its offset, or ``missing`` otherwise.

    A record found only in the replica is ``extra``, and a corrupt byte range found on only one side
    is ``unreadable``; ``offset`` is null for anything absent from the primary. If an archive is
    missing or empty on one side, all its records are reported. Duplicate records are matched in
    offset order.
    """
    nodes = primary.withColumn("copy", F.lit(False)).unionByName(
        replica.withColumn("copy", F.lit(True))
    )
    nodes = nodes.withColumn("parent", F.expr(_PARENT_NODE_EXPR))
    roots = _compare_nodes(nodes.filter(F.col("level") == ROOT_LEVEL))
    mismatches = roots.filter("NOT agree")
    for level in reversed(range(ROOT_LEVEL)):
        parent_keys = mismatches.selectExpr("archive", "node AS parent").distinct()
        children = nodes.filter(F.col("level") == level).join(
            parent_keys, ["archive", "parent"]
        )
        mismatches = _compare_nodes(children).filter("NOT agree")
    intact = roots.filter("agree AND copy").selectExpr("archive", "'intact' AS finding")
    findings = _classify_mismatches(materialize(mismatches, "differing"))
    return intact.unionByName(findings, allowMissingColumns=True)


def audit_replica(
    spark: SparkSession,
    primary: str,
    replica: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Run ``compare_trees`` on two archive directories, reading each once with ``read_warc``."""
    read = partial(read_warc, spark, blocks=False, whole_file_bytes=whole_file_bytes)
    return compare_trees(
        build_merkle_trees(read(primary)), build_merkle_trees(read(replica))
    )


def _hash_children(level: int) -> Column:
    """Hash the child digests with the level and child keys, so different nodes cannot collide."""
    children_expr = """transform(
        sort_array(collect_list(struct(node, digest))), c -> concat(c.node, ':', hex(c.digest))
    )"""
    return F.expr(
        f"unhex(sha2(concat_ws(' ', '{level}', {children_expr}), 256)) AS digest"
    )


def _compare_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``agree`` to one level's nodes: true if both sides have the node with the same digest."""
    match_count = F.count("*").over(
        Window.partitionBy("archive", "parent", "node", "digest")
    )
    return nodes.withColumn("agree", match_count == 2)


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    """Pair mismatched leaves by record id and assign a ``finding`` to each pair."""
    damage_end_expr = "IF(copy AND NOT record.readable, node + record.length, NULL)"
    offset_order = ["node", F.desc("copy")]
    with_damage_end = add_prefix_max(
        leaves.selectExpr("*", _BLOCK_EXPR), ["archive"], offset_order, damage_end_expr
    )
    keyed = with_damage_end.selectExpr(
        "archive",
        "copy",
        "coalesce(record.record_id, hex(digest)) AS name",
        "struct(node, digest, record, before > node AS in_damage) AS leaf",
        _BLOCK_EXPR,
    )
    paired = (
        add_prefix_sum(keyed, ["archive", "copy", "name"], ["leaf.node"], "1")
        .groupBy("archive", "name", F.col("before").alias("occurrence"))
        .agg(
            F.expr("max(IF(copy, NULL, leaf)) AS ours"),
            F.expr("max(IF(copy, leaf, NULL)) AS theirs"),
        )
        .withColumn("record", F.coalesce("ours.record", "theirs.record"))
    )
    return paired.selectExpr(
        "archive",
        """CASE
            WHEN ours.digest = theirs.digest THEN 'moved'
            WHEN NOT record.readable THEN 'unreadable'
            WHEN ours IS NULL THEN 'extra'
            WHEN theirs IS NOT NULL THEN 'altered'
            WHEN ours.in_damage THEN 'damaged'
            ELSE 'missing'
        END AS finding""",
        "ours.node AS offset",
        "record.length",
        "record.record_id",
        "record.target_uri",
        "theirs.node AS replica_offset",
    )
