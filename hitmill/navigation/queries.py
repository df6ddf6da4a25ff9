"""Entry points that run the navigation queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.navigation import referrals, routes, rules, structure
from hitmill.sources.tables import access_log

GOAL_PAGE = "/shop/thanks.html"


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within visits."""
    return routes.page_transitions(access_log(spark, data_dir))


def top_page_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page sequences."""
    return routes.top_page_trails(access_log(spark, data_dir))


def page_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between co-viewed pages, for use in related-page links."""
    return rules.page_association_rules(access_log(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank on the transition graph."""
    return structure.page_importance(
        structure.count_page_transitions(access_log(spark, data_dir))
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of observed clicks from the home page to each page."""
    return structure.page_click_depth(
        structure.count_page_transitions(access_log(spark, data_dir))
    )


def page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of pages connected by bidirectional transitions."""
    return structure.page_groups(
        structure.count_page_transitions(access_log(spark, data_dir))
    )


def goal_reach_probability(
    spark: SparkSession, data_dir: str, goal: str = GOAL_PAGE
) -> DataFrame:
    """Compute the probability of reaching the goal page from each page within ten clicks."""
    transitions_df = structure.count_page_transitions(access_log(spark, data_dir))
    return structure.goal_reach_probability(transitions_df, goal)


def referring_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each referring site's traffic, top landing path and broken-link requests."""
    return referrals.referring_sites(access_log(spark, data_dir))
