"""Queries that run the corpus operators with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm import (
    chats,
    decontamination,
    languages,
    mixing,
    simhash,
    substrings,
    urls,
)
from hitmill.llm.quality_classifier import classify, co_train
from hitmill.llm.quality_rules import apply_quality_rules
from hitmill.llm.tables import read_defect_labels, read_table
from hitmill.llm.text_measures import (
    n_dup_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from hitmill.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.UrlRule("block", "net"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)

# Matches HTML comments, boilerplate elements with their content, all other tags, and entities.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*>)"
    r"|&#?\w{1,32};"
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier ones and a hash of the rest."""
    deduplicated = substrings.remove_repeated_passages(_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rules."""
    reported_metrics = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
    return apply_quality_rules(
        _texts(spark, data_dir), report=reported_metrics
    ).selectExpr(
        "doc_id",
        *[metric.__name__ for metric in reported_metrics],
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of another, as ChatML with loss masks."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each URL by rule, falling back to its template's page labels.

    A fetched page is labelled bad if its visible text fails the quality rules.
    """
    pages = read_table(spark, data_dir, "pages").withColumn(
        "text", _strip_markup(F.col("html"))
    )
    labelled = apply_quality_rules(pages).selectExpr(
        "page_id", "url", "IF(html IS NULL, NULL, NOT kept) AS bad"
    )
    classified = urls.classify_urls(materialize(labelled, "labelled-urls"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    scored = classify(docs, co_train(docs, read_defect_labels(spark, data_dir)))
    return scored.select("doc_id", "junk_score", "toxic_score", "kept")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on an 80% split."""
    held_out = F.expr("crc32(STRING(doc_id)) % 5 = 0")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = languages.train_language_profiles(docs.filter("NOT held_out"))
    predictions = languages.identify_languages(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _texts(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _strip_markup(html: Column) -> Column:
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")
