"""Country prediction for hosts that are logged only by IP address."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.addresses import with_registered_block
from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hitmill.functions.hosts import is_ipv4
from hitmill.functions.paths import section_of
from hitmill.operators.countries import Countries
from hitmill.operators.fields import HAS_HOST, with_fields
from hitmill.sources.scratch import materialize_with_metrics

# Sections are hashed into this many buckets to bound the size of each host's feature list.
SECTION_HASH_BUCKETS = 4096

# Hosts with more feature tokens than this are down-weighted to this count during training.
FULL_WEIGHT_FEATURE_COUNT = 20


def numeric_host_country_guess(
    log_df: DataFrame, countries: Countries, address_blocks_df: DataFrame
) -> DataFrame:
    """Return ``host, guessed_country, registered_country`` for every IPv4 host.

    The registered country is included for comparison only and is not used in the prediction.
    """
    enriched_df = with_registered_block(
        predict_countries(log_df, countries), address_blocks_df
    )
    return enriched_df.selectExpr(
        "host", "guessed_country", "country AS registered_country"
    )


def predict_countries(log_df: DataFrame, countries: Countries) -> DataFrame:
    """Return ``host, guessed_country`` for IPv4 hosts, predicted with naive Bayes.

    The model is trained on hosts that match a country suffix. Features are a host's active UTC
    hours and the sections it requests. A host matching several countries is labelled with the one
    with the lowest position. If there are no labelled hosts, the prediction is null.
    """
    hosts_df, metrics = materialize_with_metrics(
        countries.tag(_extract_host_features(log_df), "position", keep_unmatched=True)
        .groupBy("host")
        .agg(
            F.first("clues").alias("clues"),
            F.expr("min(struct(position, country)).country AS country"),
        ),
        "clues",
        teachers=F.count("country"),
    )
    ipv4_hosts_df = hosts_df.filter(is_ipv4(F.col("host"))).drop("country")
    if not metrics["teachers"]:
        return ipv4_hosts_df.selectExpr("host", "STRING(NULL) AS guessed_country")
    weight = F.expr(f"least({FULL_WEIGHT_FEATURE_COUNT} / size(clues), 1D)")
    stages = [
        StringIndexer(
            inputCol="country", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(inputCol="clues", outputCol="features"),
        NaiveBayes(weightCol="weight", smoothing=5.0),
    ]
    model = Pipeline(stages=stages).fit(
        hosts_df.dropna(subset="country").withColumn("weight", weight)
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="guessed_country",
        labels=model.stages[0].labels,
    )
    return label_decoder.transform(model.transform(ipv4_hosts_df)).select(
        "host", "guessed_country"
    )


def _extract_host_features(log_df: DataFrame) -> DataFrame:
    """Return ``host, clues``, where ``clues`` is an array of hour and section feature tokens.

    A token seen on n distinct days is repeated ceil(sqrt(n)) times.
    """
    hour = F.expr(f"concat_ws(' ', 'hour', second DIV {SECONDS_PER_HOUR} % 24)")
    section = F.pmod(
        F.hash(section_of(F.col("page"))), F.lit(SECTION_HASH_BUCKETS)
    ).cast("string")
    return (
        with_fields(log_df, "host", "second", "page")
        .filter(HAS_HOST)
        .select(
            "host",
            F.expr(f"second DIV {SECONDS_PER_DAY} AS day"),
            F.explode(F.array(hour, F.when(F.col("page").isNotNull(), section))).alias(
                "clue"
            ),
        )
        .filter("clue IS NOT NULL")
        .distinct()
        .groupBy("host", "clue")
        .count()
        .groupBy("host")
        .agg(
            F.expr(
                "flatten(collect_list(array_repeat(clue, INT(ceil(sqrt(count)))))) AS clues"
            )
        )
    )
