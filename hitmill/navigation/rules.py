"""Association rules over sets of two or three pages viewed in the same visit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.sources.scratch import materialize
from hitmill.visits.cutting import VISIT_KEYS, VISIT_GAP, get_visit_pages


def page_association_rules(
    log_df: DataFrame,
    min_visits: int = 5,
    min_support: float = 0.002,
    min_confidence: float = 0.25,
    gap: int = VISIT_GAP,
) -> DataFrame:
    """Return ``antecedent, consequent, visits, confidence, lift`` for rules meeting the thresholds.

    An itemset is frequent if it occurs in at least ``min_visits`` visits and in at least the
    fraction ``min_support`` of all visits with a page view.

    Itemsets are counted level by level (Apriori). Each visit's basket contains only frequent pages,
    of which there are at most (mean pages per visit / ``min_support``) regardless of log or visit
    size. Identical baskets are collapsed into one row with a count, and candidate triples are
    generated only from frequent pairs.
    """
    visit_pages_df = materialize(get_visit_pages(log_df, gap), "viewed")
    num_baskets = visit_pages_df.select(*VISIT_KEYS).distinct().count()
    min_support_count = math.ceil(num_baskets * Fraction(str(min_support)))
    support_filter = f"visits >= {max(min_visits, min_support_count)}"

    frequent_pages_df = (
        visit_pages_df.groupBy("page")
        .agg(F.count("*").alias("visits"))
        .filter(support_filter)
    )
    frequent_pages_df = materialize(frequent_pages_df, "singles")
    baskets_df = materialize(
        visit_pages_df.join(frequent_pages_df, "page", "semi")
        .groupBy(*VISIT_KEYS)
        .agg(F.sort_array(F.collect_list("page")).alias("rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(F.count("*").alias("copies")),
        "baskets",
    )
    prefixes_df = _explode_next_page(baskets_df, "first")
    pairs_df = _find_frequent_itemsets(
        _explode_next_page(prefixes_df, "second"), support_filter, "first", "second"
    )
    pairs_df = materialize(pairs_df, "pairs")
    extensions_df = pairs_df.groupBy(F.expr("pages[0] AS first")).agg(
        F.expr("collect_list(pages[1]) AS partners")
    )
    pruned_df = prefixes_df.join(extensions_df, "first").withColumn(
        "rest", F.array_intersect("rest", "partners")
    )
    triples_df = _explode_next_page(_explode_next_page(pruned_df, "second"), "third")
    triples_df = add_optimizer_barrier(
        _find_frequent_itemsets(triples_df, support_filter, "first", "second", "third")
    )

    antecedents_df = frequent_pages_df.selectExpr(
        "array(page) AS pages", "visits"
    ).unionByName(pairs_df)
    return (
        pairs_df.unionByName(triples_df)
        .selectExpr("visits", "pages", "explode(pages) AS consequent")
        .withColumn("antecedent", F.expr("array_remove(pages, consequent)"))
        .join(antecedents_df.toDF("antecedent", "antecedent_visits"), "antecedent")
        .join(frequent_pages_df.toDF("consequent", "consequent_visits"), "consequent")
        .withColumn("confidence", F.expr("visits / antecedent_visits"))
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("lift", F.expr(f"confidence / (consequent_visits / {num_baskets})"))
        .select("antecedent", "consequent", "visits", "confidence", "lift")
    )


def _explode_next_page(baskets_df: DataFrame, output_col: str) -> DataFrame:
    """Explode the sorted ``rest`` array into ``output_col``, leaving later pages in ``rest``."""
    exploded_df = baskets_df.selectExpr(
        "*", f"posexplode(rest) AS (position, {output_col})"
    )
    later_pages = F.expr("slice(rest, position + 2, size(rest))")
    return exploded_df.withColumn("rest", later_pages).drop("position")


def _find_frequent_itemsets(
    candidates_df: DataFrame, support_filter: str, *page_cols: str
) -> DataFrame:
    counts_df = candidates_df.groupBy(*page_cols).agg(F.sum("copies").alias("visits"))
    return counts_df.filter(support_filter).select(
        F.array(*page_cols).alias("pages"), "visits"
    )
