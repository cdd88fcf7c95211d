"""Tests for model coverage, data leakage and performance on held-out data."""

from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tallyweek.models import states
from tallyweek.operators.frames import create_small_df
from tallyweek.plans import learning
from tallyweek.plans.timeseries_sql import WEEKLY_SERIES_SQL
from tests import brute_force as brute
from tests.support import assert_rows_equal, read_report, collect_rows


@pytest.fixture(params=["large", "odd"])
def site(request):
    return request.getfixturevalue(f"{request.param}_site")


def get_post_ages_in_weeks(site, post_type: int | None = None) -> dict[int, list[int]]:
    """Return each user's post ages in weeks, relative to the site's latest post."""
    posts = [(post, brute.week(post.creation_date)) for post in site.rows("site_posts")]
    last_week = max(week for _, week in posts)
    ages_by_user = defaultdict(list)
    for post, week in posts:
        if (
            week >= 0
            and brute.is_person(post.owner_user_id)
            and post_type in (None, post.post_type_id)
        ):
            ages_by_user[post.owner_user_id].append(last_week - week)
    return ages_by_user


def count_in_range(weeks: list[int], start: int, stop: int) -> int:
    return sum(start <= week < stop for week in weeks)


def test_dropout_model_meets_auc_and_calibration_thresholds(spark, site, out_dir):
    users = collect_rows(learning.predict_user_dropout(spark, site.path, out_dir))
    cohort = {
        user: ages
        for user, ages in get_post_ages_in_weeks(site).items()
        if count_in_range(ages, 26, 52)
    }
    expected = [
        (user, count_in_range(ages, 26, 52), not count_in_range(ages, 0, 26))
        for user, ages in cohort.items()
    ]
    assert sorted(user[:3] for user in users) == sorted(expected)
    dropped_out = np.array([user.dropped_out for user in users])
    probs = np.array([user[3] for user in users])
    assert probs.min() >= 0 and probs.max() <= 1
    if len(users) >= 500:
        auc = np.greater.outer(probs[dropped_out], probs[~dropped_out]).mean()
        assert auc >= 0.72 and abs(probs.mean() - dropped_out.mean()) <= 0.08
        assert read_report(out_dir, "dropout")["area_under_roc"] == pytest.approx(
            auc, abs=1e-3
        )


def test_forecast_beats_naive_four_week_baseline(spark, site, out_dir):
    users = collect_rows(learning.forecast_user_answers(spark, site.path, out_dir))
    cohort = {
        user: ages
        for user, ages in get_post_ages_in_weeks(site, 2).items()
        if count_in_range(ages, 4, 56)
    }
    expected = [
        (user, count_in_range(ages, 4, 8), count_in_range(ages, 0, 4))
        for user, ages in cohort.items()
    ]
    assert sorted(user[:3] for user in users) == sorted(expected)
    previous, actual, forecast = np.log1p([user[1:] for user in users]).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    errors = {
        "model_error": np.mean((forecast - actual) ** 2),
        "repeat_error": np.mean((previous - actual) ** 2),
    }
    assert read_report(out_dir, "forecast") == pytest.approx(
        {"users": len(users), **errors}
    )
    assert len(users) < 500 or errors["model_error"] <= 0.9 * errors["repeat_error"]


@pytest.mark.parametrize(
    ("job", "weeks"),
    [(learning.predict_user_dropout, 26), (learning.forecast_user_answers, 4)],
)
def test_held_out_weeks_do_not_leak_into_predictions(
    spark, odd_site, make_site, job, weeks
):
    posts = odd_site.rows("site_posts")
    events = odd_site.rows("rep_events")
    cutoff = max(brute.week(post.creation_date) for post in posts) - weeks + 1
    modified_site = make_site(
        site_posts=[
            (
                post._replace(owner_user_id=3)
                if brute.week(post.creation_date) >= cutoff
                else post
            )
            for post in posts
        ],
        rep_events=[event for event in events if brute.week(event.rep_time) < cutoff],
    )
    expected = [(user[0], user[-1]) for user in collect_rows(job(spark, odd_site.path))]
    actual_df = job(spark, modified_site.path)
    assert_rows_equal(actual_df.select("user_id", actual_df.columns[-1]), expected)


def test_accepted_answer_model_beats_random_baseline(spark, site, out_dir):
    dated_posts = [
        post for post in site.rows("site_posts") if brute.time(post.creation_date)
    ]
    last_week = max(brute.week(post.creation_date) for post in dated_posts)
    answer_ids = defaultdict(list)
    for post in dated_posts:
        if post.post_type_id == 2:
            answer_ids[post.parent_id].append(post.post_id)
    holdout = [
        post
        for post in dated_posts
        if post.post_type_id == 1 and brute.week(post.creation_date) >= last_week - 51
    ]
    expected = [
        (answer_id, post.post_id, answer_id == post.accepted_answer_id)
        for post in holdout
        if len(answer_ids[post.post_id]) > 1
        and post.accepted_answer_id in answer_ids[post.post_id]
        for answer_id in answer_ids[post.post_id]
    ]
    answers = sorted(
        collect_rows(learning.predict_accepted_answer(spark, site.path, out_dir))
    )
    assert [answer[:3] for answer in answers] == sorted(expected)

    answers_by_question = defaultdict(list)
    for answer in answers:
        assert answer.accept_probability >= 0
        answers_by_question[answer.question_id].append(answer)
    assert all(
        sum(answer[3] for answer in group) == pytest.approx(1)
        for group in answers_by_question.values()
    )
    hit_rate = np.mean(
        [
            max(group, key=lambda answer: answer[3]).is_accepted
            for group in answers_by_question.values()
        ]
    )
    baseline_rate = np.mean([1 / len(group) for group in answers_by_question.values()])
    metrics = {
        "contests": len(answers_by_question),
        "hit_rate": hit_rate,
        "guess_rate": baseline_rate,
    }
    assert read_report(out_dir, "acceptance") == pytest.approx(metrics)
    assert len(answers_by_question) < 500 or hit_rate >= baseline_rate + 0.12


def test_accept_probability_ignores_events_at_or_after_answer_time(
    spark, odd_site, make_site
):
    thread_posts = [
        (900, 1, 1, "2010-02-01", None, 901),
        (901, 2, 2, "2010-02-02", 900),
        (902, 2, 3, "2010-02-03", 900),
    ]

    def predict_with_events(*event_times: str) -> float:
        events = odd_site.rows("rep_events") + 50 * [
            (2, time, "accept", "15", 2, 901) for time in event_times
        ]
        site = make_site(
            site_posts=odd_site.rows("site_posts") + thread_posts, rep_events=events
        )
        return (
            learning.predict_accepted_answer(spark, site.path)
            .where("answer_id = 901")
            .first()
            .accept_probability
        )

    baseline = pytest.approx(predict_with_events(), rel=1e-9)
    assert predict_with_events("2010-02-02", "2010-02-05") == baseline
    assert predict_with_events("2010-02-01T23:59:59.999") != baseline


def test_role_clusters_have_exact_features_and_low_inertia(spark, site, out_dir):
    counts = Counter(
        (post.owner_user_id, post.post_type_id) for post in site.rows("site_posts")
    )
    posters = brute.established(site) & {user for user, _ in counts}
    counts.update(
        (event.user_id, event.post_type_id, event.rep_text)
        for event in site.rows("rep_events")
    )
    feature_keys = [
        (1,),
        (2,),
        (1, "upvote"),
        (1, "downvote"),
        (2, "upvote"),
        (2, "downvote"),
        (2, "accept"),
    ]
    points = np.log1p(
        [[counts[user, *key] for key in feature_keys] for user in sorted(posters)]
    )

    users, features, roles = zip(
        *sorted(collect_rows(learning.cluster_user_roles(spark, site.path, out_dir))),
        strict=True,
    )
    assert list(users) == sorted(posters) and set(roles) == set(range(5))
    np.testing.assert_allclose(features, points)
    centroids = np.array(
        [points[np.equal(roles, role)].mean(axis=0) for role in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == roles).mean() >= 0.98
    assert (
        len(users) < 500
        or distances[range(len(users)), roles].sum()
        <= 0.3 * len(users) * points.var(axis=0).sum()
    )
    _, sizes, saved_centroids = zip(
        *sorted(collect_rows(spark.read.parquet(f"{out_dir}/roles.parquet"))),
        strict=True,
    )
    assert list(sizes) == list(np.bincount(roles))
    np.testing.assert_allclose(saved_centroids, centroids)


def test_assigns_one_role_per_distinct_point_when_fewer_than_k(spark, make_site):
    owners = [1, 2, 3, 3, 4, 4, 4]
    site = make_site(
        site_users=[(user, 1_000) for user in range(1, 6)],
        site_posts=[(post_id, 2, owner) for post_id, owner in enumerate(owners)],
    )
    assert_rows_equal(
        learning.cluster_user_roles(spark, site.path).drop("features"),
        [(1, 0), (2, 0), (3, 1), (4, 2)],
    )


def test_answer_matrix_factorization_matches_dense_svd(spark, site, out_dir):
    users = sorted(brute.established(site))
    answers = [
        (post.owner_user_id, brute.week(post.creation_date))
        for post in site.rows("site_posts")
        if post[1] == 2
    ]
    counts = Counter(answer for answer in answers if answer[0] in users)
    weeks = range(max(week for _, week in counts) + 1)
    matrix = np.log1p([[counts[user, week] for week in weeks] for user in users])

    actual = sorted(
        collect_rows(learning.factor_answer_matrix(spark, site.path, out_dir))
    )
    assert [row[:2] for row in actual] == list(product(range(1, 6), weeks))
    singular_values, loadings = np.array([row[2:] for row in actual]).T.reshape(
        2, 5, len(weeks)
    )
    np.testing.assert_allclose(
        singular_values[:, 0], np.linalg.svd(matrix, compute_uv=False)[:5]
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ loadings.T, axis=0), singular_values[:, 0]
    )
    scores = np.zeros((len(users), 5))
    for user, component, score in collect_rows(
        spark.read.parquet(f"{out_dir}/pattern_scores.parquet")
    ):
        scores[users.index(user), component - 1] = score
    np.testing.assert_allclose(scores, matrix @ loadings.T, atol=1e-9)


def test_rank_one_matrix_has_one_component(spark, make_site):
    answers = product((1, 2, 3), ("2008-07-28", "2008-08-11"))
    site = make_site(
        site_users=[(user, 1_000) for user in (1, 2, 3)],
        site_posts=[(post_id, 2, *answer) for post_id, answer in enumerate(answers)],
    )
    singular_value = np.log(2) * 6**0.5
    expected = [
        (1, week, singular_value, loading)
        for week, loading in enumerate((0.5**0.5, 0.0, 0.5**0.5))
    ]
    assert_rows_equal(learning.factor_answer_matrix(spark, site.path), expected)


def test_hmm_assigns_state_to_every_user_week(spark, site, out_dir):
    labelled = (
        learning.activity_state_model(spark, site.path, out_dir).toArrow().to_pandas()
    )
    panel = site.sql(WEEKLY_SERIES_SQL).to_pandas()
    user_weeks = panel.merge(labelled, on=["user_id", "week_id"], validate="one_to_one")
    assert len(user_weeks) == len(panel) == len(labelled)
    assert user_weeks["state_probability"].between(1 / 3, 1).all()
    mean_posts_by_state = (
        (user_weeks["question"] + user_weeks["answer"])
        .groupby(user_weeks["state"])
        .mean()
    )
    assert mean_posts_by_state.reindex(states.STATES).dropna().is_monotonic_increasing
    log_likelihoods = read_report(out_dir, "activity_states")["log_likelihoods"]
    assert all(previous < current for previous, current in pairwise(log_likelihoods))


def test_hmm_smoothing_matches_sum_over_all_paths():
    model = states.StateModel.initial()
    observed = [0, 7, 3, 0]
    state_weights = np.zeros((len(observed), 3))
    transition_weights = np.zeros((3, 3))
    for path in product(range(3), repeat=len(observed)):
        weight = (
            model.first[path[0]]
            * model.moves[path[:-1], path[1:]].prod()
            * model.symbols[path, observed].prod()
        )
        state_weights[range(len(observed)), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    evidence = state_weights[0].sum()
    posteriors, transition_counts, log_likelihood = model.smooth(
        np.array(observed)[:, None]
    )
    np.testing.assert_allclose(posteriors[:, 0], state_weights / evidence)
    np.testing.assert_allclose(transition_counts, transition_weights / evidence)
    assert log_likelihood == pytest.approx(np.log(evidence))


def test_hmm_recovers_true_states_for_unseen_users(spark):
    rng = np.random.default_rng(0)
    true_states = rng.integers(3, size=(200, 6)).repeat(15, axis=1)
    levels = np.digitize(
        rng.poisson(np.array([0.02, 1.0, 6.0])[true_states]), states.POST_LEVELS[1:]
    )
    sequences_df = create_small_df(
        spark,
        enumerate(levels * len(states.FEEDBACK_LEVELS)),
        "user_id bigint, symbol array<int>",
    )
    model, _ = states.train(sequences_df.where("user_id < 100"))
    decoded = collect_rows(
        states.decode_weekly_states(sequences_df.where("user_id >= 100"), model)
    )
    assert (
        np.mean(
            [
                row.state == states.STATES[true_states[row.user_id, row.week_id]]
                for row in decoded
            ]
        )
        > 0.93
    )
