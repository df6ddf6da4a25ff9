"""Find hosts with similar page sets, such as a crawler fleet or one client with two hostnames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.fields import page_views
from hitmill.operators.pairs import generate_pairs_within_groups
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.running import add_prefix_sum
from hitmill.sources.scratch import materialize, materialize_with_metrics

HASHES_PER_BAND = 5

# LSH buckets with more sets than this are split by the sets' rarest pages before pair generation.
CROWDED_BUCKET = 32

# In a large set, pages of similar frequency are hashed into this many blocks so that no single
# task has to sort the whole set.
BLOCKS_PER_RARITY = 1024
LARGE_SET_THRESHOLD = 2_000

# Number of 64-bit words in the bitmap sketch attached to each set during pair generation.
SKETCH_WORDS = 4


def similar_hosts(
    log: DataFrame,
    min_pages: int = 10,
    min_jaccard: float = 0.7,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return pairs of similar hosts among those that viewed at least ``min_pages`` distinct pages.

    Output columns: ``host_a, host_b, shared_pages, jaccard``.

    Hosts with identical page sets are always paired, and only one representative enters the
    search. Other pairs are found by MinHash LSH, with enough bands that the false negative rate is
    at most ``miss_rate`` for a pair exactly at ``min_jaccard`` and lower for more similar pairs.

    Popular pages can put a large fraction of all hosts in one bucket, so hosts in an oversized
    bucket are only paired if they also share one of their rarest pages (prefix filtering). Bitmap
    sketches then prune the many chance bucket collisions. Neither filter adds false negatives, and
    every candidate is verified exactly. Sets are stored as (host, page) rows, so a host can have
    any number of pages.
    """
    if not (0 < min_jaccard < 1 and 0 < miss_rate < 1):
        raise ValueError("min_jaccard and miss_rate must lie between 0 and 1")
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(min_jaccard**HASHES_PER_BAND))
    )
    host_pages = materialize(
        page_views(log).select("host", "page").distinct(), "viewed"
    )
    host_sets = materialize(_assign_page_set_ids(host_pages, min_pages), "members")
    set_pages = materialize(
        host_pages.join(host_sets.filter("host = page_set"), "host").drop("host"),
        "sets",
    )

    similar_pairs = _verify_candidates(
        find_candidate_pairs(set_pages, num_bands, min_jaccard), set_pages, min_jaccard
    )
    for side in "ab":
        hosts = host_sets.selectExpr(f"page_set AS set_{side}", f"host AS {side}")
        similar_pairs = similar_pairs.join(hosts, f"set_{side}")
    identical_pairs = generate_pairs_within_groups(
        host_sets, ["page_set", "pages"], "host"
    )
    return similar_pairs.selectExpr(
        "least(a, b) AS host_a", "greatest(a, b) AS host_b", "shared_pages", "jaccard"
    ).union(identical_pairs.selectExpr("a.host", "b.host", "pages", "1D"))


def find_candidate_pairs(
    set_pages: DataFrame, num_bands: int, min_jaccard: float
) -> DataFrame:
    """Return candidate pairs ``set_a, set_b, sizes`` from ``page_set, pages, page`` rows.

    Candidates match on at least one full LSH band. In an oversized bucket they must also pass the
    prefix and positional filters (Xiao, Wang, Lin and Yu, 2008): the overlap of two sets is bounded
    by the number of pages either has from their rarest common page onward. The smaller set is the
    left side of each pair. Because the other set is at least as large, it can use a shorter prefix.

    Chance collisions grow quadratically with the number of hosts, so the bitmap filter (Sandes,
    Teodoro and Melo, 2017) prunes them as pairs are generated, before any shuffle. Each page flips
    one bit of its set's sketch, so the Hamming distance between two sketches is a lower bound on
    the number of pages in which the sets differ.
    """
    buckets, metrics = materialize_with_metrics(
        _find_shared_buckets(set_pages, num_bands),
        "buckets",
        crowded=F.count_if("is_crowded"),
    )
    sketches = materialize(_build_short_sketches(set_pages), "sketches")
    word_cols = sketches.columns[1:]
    member_exprs = ["struct(pages, page_set) AS id", *word_cols]
    small_buckets = buckets.filter("NOT is_crowded").join(sketches, "page_set")
    bucket_members = small_buckets.selectExpr(
        "bucket", *member_exprs, "pages AS remaining"
    )
    if metrics["crowded"]:
        large_buckets = buckets.filter("is_crowded")
        prefix_pages = _get_prefix_filter_pages(
            set_pages.join(large_buckets, "page_set", "semi"), min_jaccard
        )
        split_buckets = (
            large_buckets.join(sketches, "page_set")
            .join(prefix_pages.drop("pages"), "page_set")
            .selectExpr("xxhash64(bucket, page) AS bucket", *member_exprs, "remaining")
        )
        bucket_members = bucket_members.union(materialize(split_buckets, "meetings"))
    left_condition = f"remaining / (2 * id.pages - remaining) >= {min_jaccard}D"
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in word_cols
    )
    candidates = (
        generate_pairs_within_groups(
            bucket_members, ["bucket"], "id", leads=left_condition
        )
        .selectExpr(
            "a.id.page_set AS set_a",
            "b.id.page_set AS set_b",
            "a.id.pages + b.id.pages AS sizes",
            "least(a.remaining, b.remaining) AS remaining",
            f"{hamming_distance_sql} AS differing",
        )
        .filter(
            _jaccard_similarity("least(remaining, (sizes - differing) DIV 2)")
            >= min_jaccard
        )
        .select("set_a", "set_b", "sizes")
        .distinct()
    )
    return _filter_large_candidates(
        materialize(candidates, "candidates"), set_pages, min_jaccard
    )


def _jaccard_similarity(shared: str) -> Column:
    return F.expr(f"({shared}) / (sizes - ({shared}))")


def _build_short_sketches(set_pages: DataFrame) -> DataFrame:
    """Return ``page_set`` and one column for each 64-bit word of its bitmap sketch."""
    word_aggs = [
        F.expr(f"bit_xor(IF(word = {n}, bit, 0)) AS word_{n}")
        for n in range(SKETCH_WORDS)
    ]
    return (
        _with_sketch_bit(set_pages, str(SKETCH_WORDS))
        .groupBy("page_set")
        .agg(*word_aggs)
    )


def _with_sketch_bit(set_pages: DataFrame, words: str) -> DataFrame:
    """Add each page's sketch ``word`` and ``bit``. ``words`` is the SQL for the sketch length."""
    return set_pages.selectExpr(
        "*",
        f"pmod(xxhash64(page), {words}) AS word",
        "shiftleft(1L, pmod(hash(page), 64)) AS bit",
    )


def _filter_large_candidates(
    candidates: DataFrame, set_pages: DataFrame, min_jaccard: float
) -> DataFrame:
    """Refilter pairs that saturate the short sketch, using one or two sketch bits per page."""
    is_large = F.col("sizes") > 64 * SKETCH_WORDS
    num_words_sql = "shiftleft(1L, INT(ceil(log2(sizes / 64)))) AS words"
    large_pairs = candidates.filter(is_large).selectExpr("*", num_words_sql)
    sketch_sizes = large_pairs.selectExpr(
        "explode(array(set_a, set_b)) AS page_set", "words"
    ).distinct()
    sketches = materialize(
        _with_sketch_bit(set_pages.join(sketch_sizes, "page_set"), "words")
        .groupBy("page_set", "words", "word")
        .agg(F.bit_xor("bit").alias("bits")),
        "sketches",
    )
    filtered_pairs = (
        large_pairs.join(
            sketches.toDF("set_a", "words", "word", "a"), ["set_a", "words"]
        )
        .join(
            sketches.toDF("set_b", "words", "word", "b"),
            ["set_b", "words", "word"],
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(F.expr("sum(bit_count(a ^ coalesce(b, 0))) AS differing"))
        .filter(_jaccard_similarity("(sizes - differing) DIV 2") >= min_jaccard)
    )
    return candidates.filter(~is_large).union(filtered_pairs.drop("differing"))


def _assign_page_set_ids(host_pages: DataFrame, min_pages: int) -> DataFrame:
    """Return ``host, pages, page_set``. Sets match by 128-bit digest; the ID is the min host."""
    digest_cols = ["pages", "digest_1", "digest_2"]
    host_digests = add_optimizer_barrier(
        host_pages.groupBy("host")
        .agg(
            F.count("*").alias("pages"),
            *[
                F.expr(f"bit_xor(xxhash64({salt}, page)) AS digest_{salt}")
                for salt in (1, 2)
            ],
        )
        .filter(f"pages >= {min_pages}")
    )
    set_ids = add_optimizer_barrier(
        host_digests.groupBy(*digest_cols).agg(F.min("host").alias("page_set"))
    )
    return host_digests.join(set_ids, digest_cols).select("host", "pages", "page_set")


def _find_shared_buckets(set_pages: DataFrame, num_bands: int) -> DataFrame:
    """Return ``bucket, page_set, pages, is_crowded`` for LSH buckets with more than one set."""
    minhashes_sql = ", ".join(
        f"min(xxhash64(seed, {row}))" for row in range(HASHES_PER_BAND)
    )
    buckets = add_optimizer_barrier(
        set_pages.selectExpr("page_set", "pages", "xxhash64(page) AS page_hash")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .selectExpr("*", "xxhash64(page_hash, band) AS seed")
        .groupBy("page_set", "pages", "band")
        .agg(F.expr(f"xxhash64({minhashes_sql}) AS bucket"))
        .drop("band")
    )
    bucket_sizes = buckets.groupBy("bucket").count().filter("count > 1")
    shared_buckets = bucket_sizes.selectExpr(
        "bucket", f"count > {CROWDED_BUCKET} AS is_crowded"
    )
    return buckets.join(add_optimizer_barrier(shared_buckets), "bucket")


def _get_prefix_filter_pages(set_pages: DataFrame, min_jaccard: float) -> DataFrame:
    """Return each set's prefix: the pages that could be the rarest it shares with a similar set.

    ``remaining`` counts the set's pages from that page onward, in a global rarest-first order.
    """
    block_sql = f"floor(log2(count)) * {BLOCKS_PER_RARITY} + pmod(hash(page), {BLOCKS_PER_RARITY})"
    page_rarity = (
        set_pages.groupBy("page").count().selectExpr("page", f"{block_sql} AS rarity")
    )
    pages_with_blocks = set_pages.join(
        add_optimizer_barrier(page_rarity), "page"
    ).withColumn("block", F.expr(f"IF(pages > {LARGE_SET_THRESHOLD}, rarity, 0)"))
    return (
        add_prefix_sum(pages_with_blocks, ["page_set"], ["rarity", "page"], "1")
        .selectExpr("page_set", "pages", "page", "pages - before AS remaining")
        .filter(F.expr("remaining / pages") >= min_jaccard)
    )


def _verify_candidates(
    candidates: DataFrame, set_pages: DataFrame, min_jaccard: float
) -> DataFrame:
    return (
        candidates.join(set_pages.selectExpr("page_set AS set_a", "page"), "set_a")
        .join(set_pages.selectExpr("page_set AS set_b", "page"), ["set_b", "page"])
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared_pages"))
        .withColumn("jaccard", _jaccard_similarity("shared_pages"))
        .filter(F.col("jaccard") >= min_jaccard)
    )
