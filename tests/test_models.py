"""Test model accuracy on held-out data and check for data leakage."""

import random
import re
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitmill import page_views, timed_lines, with_fields
from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hitmill.hosts.profiles import host_hour_profiles
from hitmill.models import (
    forecast,
    origin,
    outliers,
    queries,
    recommendations,
    returns,
    rhythms,
    robots,
)
from hitmill.operators.salting import spread_join, with_salt
from hitmill.sources import tables
from hitmill.visits.proxies import proxy_visitor_split
from tests.made_up import line, make_log_df


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def to_dict_by_key(df, key, column):
    return df.toPandas().set_index(key)[column].to_dict()


def test_robot_scores_rank_holdout_hosts_without_label_leakage(spark, medium_tables):
    log_df = tables.access_log(spark, medium_tables)
    labels_df = tables.host_labels(spark, medium_tables)
    scored_df = robots.robot_host_scores(log_df, labels_df)
    holdout_pdf = scored_df.where("held_out AND label IS NOT NULL").toPandas()
    assert area_under_curve(holdout_pdf.robot_score, holdout_pdf.label) >= 0.8

    flipped_labels_df = labels_df.withColumn("is_robot", F.expr("is_robot != holdout"))
    new_scores = to_dict_by_key(
        robots.robot_host_scores(log_df, flipped_labels_df), "host", "robot_score"
    )
    assert new_scores == pytest.approx(
        to_dict_by_key(scored_df, "host", "robot_score"), abs=1e-9
    )


def test_host_label_comes_from_latest_non_null_review(spark, awkward_tables):
    reviews = tables.host_labels(spark, awkward_tables).collect()
    for row in queries.robot_host_scores(spark, awkward_tables).collect():
        host_reviews = [review for review in reviews if review.host == row.host]
        labels = [
            (r.reviewed_at, r.is_robot) for r in host_reviews if r.is_robot is not None
        ]
        assert row.label == (max(labels)[1] if labels else None)
        assert row.held_out == any(review.holdout for review in host_reviews)
        assert 0 <= row.robot_score <= 1


def test_return_scores_predict_last_two_weeks_without_leakage(spark, medium_tables):
    log_df = timed_lines(tables.access_log(spark, medium_tables))
    scored_df = returns.host_return_scores(log_df)
    scored_pdf = scored_df.toPandas()
    assert area_under_curve(scored_pdf.return_score, scored_pdf.returned) >= 0.72

    days_before_end = F.datediff(
        F.lit(log_df.agg(F.max("log_date")).first()[0]), "log_date"
    )
    rescored_df = returns.host_return_scores(
        log_df.where(~days_before_end.between(1, 13))
    )
    assert to_dict_by_key(rescored_df, "host", "return_score") == pytest.approx(
        to_dict_by_key(scored_df, "host", "return_score"), abs=1e-9
    )


def test_hourly_profile_clusters_are_compact(spark, medium_tables):
    clusters_pdf = queries.host_rhythm_clusters(spark, medium_tables).toPandas()
    counts = to_dict_by_key(
        host_hour_profiles(tables.access_log(spark, medium_tables)), "host", "counts"
    )
    assert set(clusters_pdf.host) == {
        host for host, hourly_counts in counts.items() if sum(hourly_counts) >= 20
    }
    profiles = (
        np.array([counts[host] for host in clusters_pdf.host])
        / clusters_pdf.requests.to_numpy()[:, None]
    )
    centroids = np.array(
        [profiles[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[clusters_pdf.index, clusters_pdf.cluster] == pytest.approx(
        clusters_pdf.squared_distance, abs=1e-9
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.9
    assert (
        clusters_pdf.squared_distance.sum()
        <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("hours", [[3], [3, 3], [3, 3, 9]])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, hours):
    lines = [
        line(f"h{i}", hour * SECONDS_PER_HOUR) for i, hour in enumerate(hours)
    ] * 20
    result = rhythms.host_rhythm_clusters(make_log_df(spark, lines)).collect()
    assert len(result) == len(hours) and {row.squared_distance for row in result} == {0}
    assert len({row.cluster for row in result}) == len(set(hours))


def test_forecast_beats_previous_week_baseline_without_leakage(spark, medium_tables):
    log_df, countries = tables.read_log_and_countries(spark, medium_tables)
    forecast_df = forecast.hourly_traffic_forecast(log_df, countries)
    forecast_pdf = forecast_df.toPandas()
    assert (
        set(forecast_pdf.groupby("country").size()) == {168}
        and forecast_pdf.forecast.min() >= 0
    )
    squared_errors = [
        ((forecast_pdf[column] - forecast_pdf.actual) ** 2).sum()
        for column in ("forecast", "week_before")
    ]
    assert squared_errors[0] < 0.8 * squared_errors[1]

    timestamped_df = timed_lines(log_df, "second")
    last_days_df = timestamped_df.where(
        F.col("second")
        > timestamped_df.agg(F.max("second")).first()[0] - 6 * SECONDS_PER_DAY
    )
    perturbed_df = forecast.hourly_traffic_forecast(
        timestamped_df.union(last_days_df), countries
    )
    key = ["country", "hour_start"]
    assert to_dict_by_key(perturbed_df, key, "forecast") == pytest.approx(
        to_dict_by_key(forecast_df, key, "forecast"), abs=1e-9
    )


def test_forecast_requires_only_one_training_row(spark, countries):
    lines = [
        line("a.de", 0),
        line("a.de", 168 * SECONDS_PER_HOUR),
        line("new.ca", 5 * SECONDS_PER_HOUR),
    ]
    forecast_pdf = forecast.hourly_traffic_forecast(
        make_log_df(spark, lines), countries
    ).toPandas()
    assert (
        list(forecast_pdf.country) == ["Germany"] * 168
        and np.isfinite(forecast_pdf.forecast).all()
    )
    assert (
        forecast_pdf.actual == forecast_pdf.week_before
    ).all() and forecast_pdf.actual.sum() == 1


def test_forecast_uses_earliest_weeks_of_twenty_week_history(spark, countries):
    lines = [
        line("a.de", day * SECONDS_PER_DAY + 3 * SECONDS_PER_HOUR) for day in range(28)
    ]
    lines += [
        line("a.de", day * SECONDS_PER_DAY + 15 * SECONDS_PER_HOUR)
        for day in range(140)
    ]
    forecast_df = forecast.hourly_traffic_forecast(make_log_df(spark, lines), countries)
    hour = F.expr(f"unix_seconds(hour_start) DIV {SECONDS_PER_HOUR} % 24 AS hour")
    hourly_totals = dict(forecast_df.groupBy(hour).sum("forecast").collect())
    assert hourly_totals[15] > hourly_totals[3] > hourly_totals[4] == 0


def test_recommendations_beat_popularity_baseline(spark, large_tables):
    log_df = tables.access_log(spark, large_tables)
    history_by_host = defaultdict(set)
    for host, page, _ in recommendations.build_view_history(log_df).collect():
        history_by_host[host].add(page)
    viewed_pairs = set(page_views(log_df).select("host", "page").distinct().collect())
    viewer_counts = Counter(
        page for pages in history_by_host.values() for page in pages
    )
    popular_pages = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))
    baseline = [
        (host, page)
        for host, pages in history_by_host.items()
        for page in [
            page for page in popular_pages[: len(pages) + 5] if page not in pages
        ][:5]
    ]

    result_pdf = (
        queries.page_recommendations(spark, large_tables)
        .orderBy("host", "rank")
        .toPandas()
    )
    assert set(result_pdf.host) == set(history_by_host) and list(
        result_pdf["rank"]
    ) == [1, 2, 3, 4, 5] * len(history_by_host)
    assert result_pdf.groupby("host").score.diff().max() <= 0
    recommended = set(zip(result_pdf.host, result_pdf.page))
    assert len(recommended) == len(result_pdf) and not any(
        page in history_by_host[host] for host, page in recommended
    )
    assert len(recommended & viewed_pairs) >= 1.5 * len(set(baseline) & viewed_pairs)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(8)
    directories = ["/", "/a/", "/a/x/", "/a/y/", "/a/y/deep/", "/b/", "/b/x/"]
    pages = [f"{directory}{i}.html" for directory in directories for i in range(8)]
    views = Counter((f"h{rng.randrange(30)}", rng.choice(pages)) for _ in range(300))
    viewer_counts = Counter(page for _, page in views)

    def compute_score(host, page):
        total = 0
        for depth, weight in enumerate(
            recommendations.DEPTH_WEIGHTS[: page.count("/")]
        ):
            directory = "/".join(page.split("/")[: depth + 1]) + "/"
            directory_pages = [
                other for other in viewer_counts if other.startswith(directory)
            ]
            host_views = sum(views[host, other] for other in directory_pages)
            total += (
                weight
                * host_views
                * viewer_counts[page]
                / sum(viewer_counts[other] for other in directory_pages)
            )
        return total

    rows = [(*key, count) for key, count in views.items()]
    history_df = spark.createDataFrame(rows, "host STRING, page STRING, views BIGINT")
    result = recommendations.page_recommendations(history_df, k=3).collect()
    assert len(result) == 3 * 30
    for host, rank, page, actual_score in result:
        expected_score = sorted(
            compute_score(host, other)
            for other in viewer_counts
            if not views[host, other]
        )[-rank]
        assert (
            actual_score == pytest.approx(expected_score) == compute_score(host, page)
        )


def test_recommendation_joins_salt_skewed_keys(spark, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(f"h{i}", f"/{i % 9}.html", 1) for i in range(600)]
    history_df = spark.createDataFrame(rows, "host STRING, page STRING, views BIGINT")
    with mock.patch.object(
        recommendations, "spread_join", wraps=spread_join
    ) as join_spy:
        recommendations.page_recommendations(history_df).explain()
    assert re.search(
        r"hashpartitioning\(directory#\d+, rank#\d+L, salt#", capsys.readouterr().out
    )
    assert join_spy.call_count == 2
    for skewed_df, _, join_keys, salt_by in (
        call.args for call in join_spy.call_args_list
    ):
        salted_pdf = with_salt(skewed_df, salt_by).toPandas()
        assert salted_pdf.groupby(join_keys).size().max() == 600
        assert salted_pdf.groupby([*join_keys, "salt"]).size().max() < 30


def test_recommendations_are_limited_to_unseen_pages_from_history(spark):
    views = [
        ("a", 0, "/1.html"),
        ("a", 0, "/x/y/z/2.html"),
        ("b", 0, "/1.html"),
        ("b", 0, "/x/"),
    ]
    views += [("b", 1, "/new.html"), ("late", 14, "/logo.gif")]
    log_df = make_log_df(
        spark, [line(host, day * SECONDS_PER_DAY, page) for host, day, page in views]
    )
    result_df = recommendations.page_recommendations(
        recommendations.build_view_history(log_df)
    )
    assert result_df.drop("score").collect() == [("b", 1, "/x/y/z/2.html")]


def test_country_predictions_beat_majority_class_baseline(spark, large_tables):
    known_countries = [
        row.country for row in tables.countries(spark, large_tables).table.collect()
    ]
    predictions_pdf = queries.numeric_host_country_guess(spark, large_tables).toPandas()
    labeled_pdf = predictions_pdf[
        predictions_pdf.registered_country.isin(known_countries)
    ]
    baseline_accuracy = labeled_pdf.registered_country.value_counts(
        normalize=True
    ).max()
    assert (
        labeled_pdf.guessed_country == labeled_pdf.registered_country
    ).mean() >= baseline_accuracy + 0.04


@pytest.mark.parametrize(("teacher", "guess"), [("a.de", "Germany"), ("a.com", None)])
def test_country_prediction_includes_hosts_without_valid_timestamps(
    spark, countries, teacher, guess
):
    log_df = make_log_df(
        spark, [f"{teacher} - -", "10.0.0.1 - -", line("10.0.0.2"), line("10.0.0.256")]
    )
    predictions_df = origin.predict_countries(log_df, countries)
    assert sorted(predictions_df.collect()) == [
        ("10.0.0.1", guess),
        ("10.0.0.2", guess),
    ]


def test_novel_attack_ranks_as_top_outlier(spark, medium_tables):
    # Simulate a brute-force login attack.
    attack_lines = [
        line("intruder", 7 * n, "/login", 401, "-", "POST") for n in range(400)
    ]
    log_df = tables.access_log(spark, medium_tables).union(
        make_log_df(spark, attack_lines)
    )
    ranked_pdf = outliers.unusual_hosts(log_df).orderBy("rank").toPandas()
    host_count = (
        with_fields(log_df, "host")
        .where("host != ''")
        .select("host")
        .distinct()
        .count()
    )
    assert list(ranked_pdf["rank"]) == list(range(1, host_count + 1))
    assert ranked_pdf.score.is_monotonic_decreasing
    assert (ranked_pdf.host[0], ranked_pdf.peers[0]) == ("intruder", 1)


def test_proxy_traffic_is_split_into_visitors(spark):
    rng = random.Random(6)
    requests = []
    for visitor in range(700):
        host = "proxy" if visitor < 300 else f"reader{visitor}"
        second, section, topic = (
            rng.randrange(12 * SECONDS_PER_HOUR),
            rng.randrange(12),
            0,
        )
        for _ in range(rng.randint(2, 8)):
            topic = topic if rng.random() < 0.7 else rng.randrange(6)
            directory = f"/s{section}/t{topic}"
            requests.append(
                (second, host, f"{directory}/{rng.randrange(9)}.html", visitor)
            )
            requests.append((second + 1, host, f"{directory}/picture.jpg", visitor))
            second += 2 + int(rng.expovariate(1 / 50))
    requests += [(9 * n, "crawler", f"/s{n % 12}/t0/1.html", -1) for n in range(300)]
    requests.sort()
    log_df = make_log_df(
        spark, [line(host, second, path) for second, host, path, _ in requests]
    )

    # The proxy produces about 125 lines per half hour.
    result, *other_results = (
        sorted(proxy_visitor_split(log_df, block_lines=size).collect())
        for size in (10**6, 400, 7)
    )
    assert other_results == [result, result]
    assert sorted(row.line_id for row in result) == [
        line_id for line_id, request in enumerate(requests) if request[1] == "proxy"
    ]

    def count_pairs(labels):
        return sum(size * (size - 1) for size in Counter(labels).values())

    predicted_ids = [row.visitor_id for row in result]
    true_ids = [requests[row.line_id][3] for row in result]
    true_positives = count_pairs(zip(predicted_ids, true_ids))
    assert (
        true_positives / count_pairs(predicted_ids) >= 0.75
        and true_positives / count_pairs(true_ids) >= 0.75
    )


def test_visitor_id_is_stable_across_block_boundaries(spark):
    def make_requests(host, section, view_count, start=0):
        return [
            (start + 20 * n, host, f"/s{section}/t/{n}.html") for n in range(view_count)
        ]

    requests = sorted(
        make_requests("proxy", 0, 40) + make_requests("proxy", 1, 40, start=7)
    )
    for visitor in range(120):
        requests += make_requests(f"reader{visitor}", visitor % 6, 30)
    log_df = make_log_df(
        spark, [line(host, second, path) for second, host, path in requests]
    )
    log_df = log_df.withColumn("line_id", F.col("line_id") + 2**60)
    proxies_df = spark.createDataFrame([("proxy",)], "host STRING")

    result_df = proxy_visitor_split(log_df, proxies_df, block_lines=12).select(
        "line_id", "visitor_id"
    )
    assert sorted(result_df.collect()) == [
        (2**60 + n, 2**60 + n % 2) for n in range(80)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.unusual_hosts,
        queries.host_return_scores,
        queries.host_rhythm_clusters,
        queries.hourly_traffic_forecast,
        queries.page_recommendations,
    ],
)
def test_models_return_no_nulls_on_edge_case_tables(spark, awkward_tables, query):
    result_pdf = query(spark, awkward_tables).toPandas()
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
