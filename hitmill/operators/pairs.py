"""Pair generation within groups, for the few analyses whose output is itself a set of pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators.reuse import add_optimizer_barrier

MEMBERS_PER_CHUNK = 500


def generate_pairs_within_groups(
    members: DataFrame,
    keys: Sequence[str],
    id_col: str,
    strip_size: int = MEMBERS_PER_CHUNK,
    leads: str = "true",
) -> DataFrame:
    """Return each group's member pairs as structs ``a`` and ``b``, with a.<id_col> < b.<id_col>.

    Only members that satisfy the SQL predicate ``leads`` can be ``a``, and the cost scales with
    their number. Large groups are hashed into chunks of about ``strip_size`` members, and each pair
    of chunks gets its own join key, so the work is spread over many tasks in bounded pieces.
    Groups that cannot produce a pair are filtered out early.
    """
    members = add_optimizer_barrier(members)
    group_sizes = members.groupBy(*keys).agg(
        F.expr(f"struct(count_if({leads}) AS leaders, count(*) AS members) AS crowd")
    )
    if keys:
        with_sizes = members.join(
            group_sizes.filter("crowd.leaders > 0 AND crowd.members > 1"), list(keys)
        )
    else:
        with_sizes = members.withColumn("crowd", group_sizes.scalar())
    member_struct = F.struct(
        *[column for column in members.columns if column not in keys]
    )
    hashed_members = add_optimizer_barrier(
        with_sizes.select(
            *keys,
            member_struct.alias("member"),
            F.expr(leads).alias("leads"),
            F.xxhash64(id_col).alias("lot"),
            F.expr(f"ceil(crowd.leaders / {strip_size}) AS height"),
            F.expr(f"ceil(crowd.members / {strip_size}) AS width"),
        )
    )
    left = hashed_members.filter("leads").selectExpr(
        *keys,
        "member AS a",
        "pmod(lot, height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    right = hashed_members.selectExpr(
        *keys,
        "member AS b",
        "pmod(lot, width) AS x",
        "explode(sequence(0, height - 1)) AS y",
    )
    return (
        left.join(right.hint("merge"), [*keys, "x", "y"])
        .filter(f"a.{id_col} < b.{id_col}")
        .select(*keys, "a", "b")
    )
