"""Tests that models recover synthetic structure, beat their baselines on held-out data and handle edge cases."""

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF

from tests import plain_python
from tests.helpers import JULY, make_df, collect_sorted_rows, read_table_rows
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY
from threadmill.models.automation import (
    SIGNAL_WEIGHTS,
    automated_accounts,
    score_automation,
)
from threadmill.models.clusters import cluster_communities, subreddit_clusters
from threadmill.models.discussion import predict_discussion, predict_held_out
from threadmill.models.recommender import recommend_subreddits
from threadmill.models.text_classifier import classify_held_out, predict_subreddit
from threadmill.models.topic_likelihood import log_likelihood
from threadmill.models.topics import submission_topics, compute_topic_shares


@pytest.fixture(autouse=True)
def reports(caplog):
    caplog.set_level(logging.INFO, "threadmill")


def is_held_out(row: dict) -> bool:
    return row["id"].endswith(tuple("0123456"))


@pytest.mark.parametrize(
    ("tables", "margin"),
    [("awkward_dir", None), ("sample_dir", 0.1), ("large_dir", 0.25)],
)
def test_text_classifier_predicts_subreddit(spark, request, caplog, tables, margin):
    data_dir = request.getfixturevalue(tables)
    valid_comments = [
        row
        for row in read_table_rows(data_dir, "stored_comments")
        if row["subreddit"] is not None
        and row["body"] not in (None, "", "[deleted]", "[removed]")
    ]
    train_label_counts = Counter(
        row["subreddit"].lower() for row in valid_comments if not is_held_out(row)
    )
    rows = predict_subreddit(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (row["id"], row["subreddit"].lower())
        for row in filter(is_held_out, valid_comments)
    )
    assert {row.predicted for row in rows} <= set(train_label_counts)
    baseline_accuracy = np.mean(
        [row.community == train_label_counts.most_common(1)[0][0] for row in rows]
    )
    # The edge-case tables are random, so there is no signal to learn.
    assert (
        margin is None
        or np.mean([row.community == row.predicted for row in rows])
        >= baseline_accuracy + margin
    )
    assert "held-out accuracy" in caplog.text


def test_held_out_labels_and_unseen_words_do_not_affect_predictions(spark):
    posts = [
        ("a", "Cats", "purr purr"),
        ("b", "Dogs", "Woof!"),
        ("c", "dogs", "woof bark"),
    ]
    posts += [
        ("0", "secret", "PURR"),
        ("1", "secret", "unseen"),
        ("2", "secret", "?!"),
        ("3", "cats", "woof"),
    ]
    predictions_df = classify_held_out(
        make_df(spark, "id string, subreddit string, body string", posts)
    )
    assert collect_sorted_rows(predictions_df, "id", "predicted") == [
        ("0", "cats"),
        ("1", "dogs"),
        ("2", "dogs"),
        ("3", "dogs"),
    ]
    untrained_predictions_df = classify_held_out(
        make_df(spark, "id string, subreddit string, body string", posts[-1:])
    )
    assert collect_sorted_rows(untrained_predictions_df) == [("3", "cats", None)]


def test_discussion_model_beats_random_baseline(spark, large_dir, caplog):
    rows = collect_sorted_rows(predict_discussion(spark, large_dir))
    labels = np.array([row[1] for row in rows])
    probabilities = np.array([row[2] for row in rows])
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert auc >= 0.68
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert "area under the ROC curve" in caplog.text
    assert collect_sorted_rows(predict_discussion(spark, large_dir)) == rows


def test_every_held_out_submission_gets_a_probability(spark, awkward_dir):
    labelled_rows = [
        row
        for row in read_table_rows(awkward_dir, "stored_submissions")
        if row["num_comments"] is not None
    ]
    rows = collect_sorted_rows(predict_discussion(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(
        (row["id"], row["num_comments"] >= 5)
        for row in filter(is_held_out, labelled_rows)
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    single_class_df = make_df(
        spark,
        SUBMISSIONS,
        [
            {"id": submission_id, "num_comments": n}
            for submission_id, n in [("a", 0), ("b", 0), ("0", 9)]
        ],
    )
    assert collect_sorted_rows(predict_held_out(single_class_df)) == [("0", True, 0.25)]


@pytest.mark.parametrize(("tables", "lead"), [("awkward_dir", 0), ("large_dir", 2.5)])
def test_recommender_beats_popularity_baseline(spark, request, caplog, tables, lead):
    data_dir = request.getfixturevalue(tables)
    rows = [
        row
        for row in read_table_rows(data_dir, "stored_summary")
        if plain_python.is_dated(row) and row["subreddit"] is not None
    ]
    author_communities = defaultdict(dict)
    for row in sorted(
        rows, key=lambda row: (row["created_utc"], row["subreddit"].lower())
    ):
        if plain_python.is_named(row["author"]):
            author_communities[row["author"]].setdefault(row["subreddit"].lower())
    held_out = {
        author: seen.popitem()[0]
        for author, seen in author_communities.items()
        if len(seen) >= 3
    }
    author_counts = Counter(
        community for seen in author_communities.values() for community in seen
    )
    by_popularity = sorted(
        author_counts, key=lambda community: (-author_counts[community], community)
    )
    baseline = {
        author: [name for name in by_popularity if name not in seen][:10]
        for author, seen in author_communities.items()
    }

    recommendations = defaultdict(dict)
    for author, rank_no, community, affinity in collect_sorted_rows(
        recommend_subreddits(spark, data_dir)
    ):
        assert rank_no == len(recommendations[author]) + 1 and affinity <= min(
            recommendations[author].values(), default=affinity
        )
        assert (
            community in author_counts and community not in author_communities[author]
        )
        recommendations[author][community] = affinity
    assert all(
        len(recommendations[author]) == len(baseline[author])
        for author in author_communities
    )
    hits, baseline_hits = (
        sum(held_out[author] in top_k[author] for author in held_out)
        for top_k in (recommendations, baseline)
    )
    assert hits >= lead * baseline_hits
    assert (
        f"is {hits / len(held_out):.3f}, against {baseline_hits / len(held_out):.3f}"
        in caplog.text
    )


def test_recovers_synthetic_clusters_despite_bot_posting_in_every_subreddit(spark):
    rng = random.Random(2)
    true_clusters = [{f"{letter}{i}" for i in range(12)} for letter in "abcde"]
    all_subreddits = sorted(set().union(*true_clusters))
    rows = [{"author": "bot", "subreddit": name} for name in all_subreddits] + [
        {"author": "hermit", "subreddit": "apart"}
    ]
    for author in range(600):
        names = rng.sample(sorted(rng.choice(true_clusters)), 3) + rng.sample(
            all_subreddits, rng.random() < 0.3
        )
        rows += [
            {
                "author": str(author),
                "subreddit": name,
                "created_utc": JULY + rng.randrange(999),
            }
            for name in names
        ]
    predicted_clusters = defaultdict(set)
    clusters_df = cluster_communities(make_df(spark, SUMMARY, rows))
    reordered_df = make_df(
        spark,
        SUMMARY,
        [row | {"created_utc": JULY + rng.randrange(9)} for row in reversed(rows)],
    )
    assert collect_sorted_rows(
        cluster_communities(reordered_df)
    ) == collect_sorted_rows(clusters_df)
    for row in clusters_df.collect():
        predicted_clusters[row.cluster, row.cluster_size].add(row.community)
    assert sorted(predicted_clusters.values(), key=min) == sorted(
        [*true_clusters, {"apart"}], key=min
    )
    assert all(
        name in members and size == len(members)
        for (name, size), members in predicted_clusters.items()
    )


def test_every_community_with_an_author_is_clustered(spark, awkward_dir, as_if_large):
    rows = [
        row
        for row in read_table_rows(awkward_dir, "stored_summary")
        if plain_python.is_named(row["author"])
    ]
    memberships = {
        (row["subreddit"].lower(), row["author"])
        for row in rows
        if row["subreddit"] is not None
    }
    expected = sorted(Counter(community for community, _ in memberships).items())
    assert (
        collect_sorted_rows(
            subreddit_clusters(spark, awkward_dir), "community", "authors"
        )
        == expected
    )


def test_recovers_synthetic_topics(spark):
    rng = random.Random(4)
    vocabularies = {
        topic: [f"{topic}{i}" for i in range(40)] for topic in ("cat", "ship", "bread")
    }
    rows = [
        {
            "id": f"{topic}{i}",
            "subreddit": topic,
            "created_utc": JULY,
            "title": " ".join(["the", *rng.sample(words, 8)]),
        }
        for topic, words in vocabularies.items()
        for i in range(200)
    ]
    dominant_topics = (
        compute_topic_shares(make_df(spark, SUBMISSIONS, rows), n_topics=3)
        .filter("share > 0.8")
        .collect()
    )
    assert len({row.topic for row in dominant_topics}) == 3
    assert all(
        term.startswith(row.community)
        for row in dominant_topics
        for term in row.top_terms.split()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_topic_shares_sum_to_one_and_cover_every_submission(spark, request, tables):
    submissions = read_table_rows(request.getfixturevalue(tables), "stored_submissions")
    topics_df = submission_topics(spark, request.getfixturevalue(tables))
    expected_count = sum(
        plain_python.is_dated(row) and row["subreddit"] is not None
        for row in submissions
    )
    assert (
        topics_df.filter("topic = 0").groupBy().sum("submissions").first()[0]
        == expected_count
    )
    share_totals_df = topics_df.groupBy("community", "created_month").sum("share")
    assert {round(row[2], 6) for row in share_totals_df.collect()} == {1}


def test_topics_are_independent_of_row_order_and_parallelism(
    spark, sample_dir, monkeypatch
):
    submissions_df = spark.read.parquet(f"{sample_dir}/stored_submissions.parquet")
    expected_df = compute_topic_shares(submissions_df, attempts=1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    actual_df = compute_topic_shares(submissions_df.repartition(3, "title"), attempts=1)
    assert collect_sorted_rows(
        expected_df, "community", "topic", "top_terms"
    ) == collect_sorted_rows(actual_df, "community", "topic", "top_terms")


def make_topic_texts(n_texts: int) -> list[tuple[str, list[str]]]:
    rng = random.Random(5)
    topics = rng.choices(["cat", "ship", "bread"], k=n_texts)
    return [
        (topic, [f"{topic}{rng.randrange(40)}" for _ in range(8)]) for topic in topics
    ]


def test_log_likelihood_matches_spark_lda(spark):
    texts_df = spark.createDataFrame(
        [*make_topic_texts(60), ("none", [])], "theme string, terms array<string>"
    )
    documents_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=256
    ).transform(texts_df)
    model = LDA(k=3, maxIter=4, seed=0, subsamplingRate=1.0, learningOffset=1e-6).fit(
        documents_df.coalesce(1)
    )
    for df in (
        documents_df,
        documents_df.filter("theme = 'none'"),
        documents_df.limit(0),
    ):
        assert log_likelihood(model, df) == pytest.approx(
            model.logLikelihood(df), rel=1e-4
        )


def test_selects_best_topic_model_without_spark_per_document_likelihood_pass(
    spark, monkeypatch
):
    rows = [
        {
            "id": str(i),
            "subreddit": topic,
            "created_utc": JULY,
            "title": " ".join(words),
        }
        for i, (topic, words) in enumerate(make_topic_texts(300))
    ]

    def collect_topic_shares() -> dict:
        shares = compute_topic_shares(
            make_df(spark, SUBMISSIONS, rows), n_topics=3, steps=2
        ).collect()
        return {(row.community, row.topic, row.top_terms): row.share for row in shares}

    def spy_log_likelihood(model: LDAModel, documents_df) -> float:
        document_counts.append(documents_df.count())
        return original_log_likelihood(model, documents_df)

    document_counts = []
    original_log_likelihood = LDAModel.logLikelihood
    monkeypatch.setattr(LDAModel, "logLikelihood", spy_log_likelihood)
    actual_shares = collect_topic_shares()
    assert sum(document_counts) == 0
    monkeypatch.setattr("threadmill.models.topics.log_likelihood", spy_log_likelihood)
    assert actual_shares == pytest.approx(collect_topic_shares())
    assert len(document_counts) == 3


def test_flags_bot_but_not_active_human(spark):
    rng = random.Random(6)
    bot_posts = [
        (
            "program",
            f"s{step % 30}",
            JULY + 1800 * step,
            f"Your reminder number {step} is set",
        )
        for step in range(100)
    ]
    evening_timestamps = [
        JULY + 86400 * rng.randrange(60) + rng.randrange(64_800, 79_200)
        for _ in range(300)
    ]
    human_posts = [
        (
            "person",
            rng.choice(["a", "b", "c"]),
            ts,
            "".join(rng.sample("abcdefghij", 9)),
        )
        for ts in evening_timestamps
    ]
    edge_case_posts = [
        ("newcomer", "a", JULY, "hi"),
        ("newcomer", "b", JULY + 9000, "hi"),
        ("blank", None, None, None),
        ("[deleted]", "a", JULY, "x"),
    ]
    rows = [
        dict(zip(("author", "subreddit", "created_utc", "body"), post))
        for post in bot_posts + human_posts + edge_case_posts
    ]
    scores_df = score_automation(
        make_df(spark, SUBMISSIONS, []), make_df(spark, COMMENTS, rows)
    )
    expected = [
        ("blank", 1, False),
        ("newcomer", 2, False),
        ("person", 300, False),
        ("program", 100, True),
    ]
    assert (
        collect_sorted_rows(scores_df, "author", "n_posts", "likely_automated")
        == expected
    )


def test_regularity_distinguishes_long_fixed_intervals_from_sporadic_bursts(spark):
    fortnightly_posts = [
        ("fortnightly", JULY + 14 * 86400 * step) for step in range(12)
    ]
    burst_posts = [
        ("pairs", JULY + 86400 * day + second)
        for day in (0, 20, 95, 130, 260, 281)
        for second in (0, 60)
    ]
    rows = [
        {"author": author, "created_utc": ts}
        for author, ts in fortnightly_posts + burst_posts
    ]
    scores_df = score_automation(
        make_df(spark, SUBMISSIONS, []), make_df(spark, COMMENTS, rows)
    )
    assert collect_sorted_rows(scores_df, "author", "regularity") == [
        ("fortnightly", 1.0),
        ("pairs", 0.0),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_flags_account_with_most_duplicate_comments(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    comments = [
        row
        for row in read_table_rows(data_dir, "stored_comments")
        if plain_python.is_named(row["author"])
    ]
    (bot, _), _ = Counter((row["author"], row["body"]) for row in comments).most_common(
        1
    )[0]
    rows = automated_accounts(spark, data_dir).collect()
    assert [row.author for row in rows if row.likely_automated] == [bot]
    assert all(
        0 <= row[column] <= 1
        for row in rows
        for column in (*SIGNAL_WEIGHTS, "automation_score")
    )
