"""User lifecycle and site activity metrics: sign-ups, retention and churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.times import utc_date
from tallyweek.functions.values import total
from tallyweek.operators.facts import (
    filter_valid_weeks,
    filter_real_users,
    filter_by_users,
    filter_valid_time,
)
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.weekly import (
    materialize_weeks,
    user_week_window,
    weekly_activity,
)
from tallyweek.runtime.scratch import materialize_with_metric
from tallyweek.site import ANSWER, MIN_REPUTATION, PLACEHOLDER_USER_ID, QUESTION

# A user has churned if their last access is more than this many weeks before the latest access by any user.
CHURN_INACTIVITY_WEEKS = 12


def compute_cohort_retention(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort that posts each month, through the latest post's month."""
    user_months = filter_valid_time(posts, "created_at").select(
        "user_id", _month_index("created_at").alias("month")
    )
    user_months, last_month = materialize_with_metric(
        user_months.distinct(), F.max("month")
    )
    user_cohorts = filter_valid_time(filter_real_users(users), "creation_time").select(
        "user_id", _month_index("creation_time").alias("cohort")
    )
    active_counts = (
        user_months.join(user_cohorts, "user_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
    )
    last_month_col = F.lit(last_month).cast("int")
    cohort_sizes = (
        user_cohorts.filter(F.col("cohort") <= last_month_col)
        .groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
    )
    cohort_months = cohort_sizes.withColumn(
        "month", F.explode(F.sequence("cohort", last_month_col))
    )
    return (
        cohort_months.join(active_counts, ["cohort", "month"], "left")
        .fillna(0, "active_users")
        .selectExpr(
            "make_date(cohort div 12, cohort % 12 + 1, 1) AS cohort_month",
            "month - cohort AS months_since",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def _month_index(timestamp_col: str) -> Column:
    """Return the number of months since January of year 0, in UTC."""
    date_col = utc_date(timestamp_col)
    return F.year(date_col) * 12 + F.month(date_col) - 1


def compute_tenure_curve(
    established: DataFrame, posts: DataFrame, events: DataFrame
) -> DataFrame:
    """Average questions, answers and reputation change by weeks since sign-up, over all users observed that long.

    ``established`` must include creation_week. Inactive weeks contribute only to the denominator, the number
    of observed users, which is derived from weekly sign-up counts.
    """
    user_cohorts = established.select("user_id", "creation_week")
    activity = weekly_activity(posts, events).join(user_cohorts, "user_id")
    cohort_activity = activity.groupBy("creation_week", "week_id").agg(
        *(F.sum(name).alias(name) for name in ("question", "answer", "repsum"))
    )
    cohort_activity, last_week = materialize_weeks(cohort_activity)
    cohort_sizes = (
        user_cohorts.filter(f"creation_week BETWEEN 0 AND {last_week}")
        .groupBy("creation_week")
        .count()
    )
    observed_counts = cohort_sizes.selectExpr(
        "count", f"explode(sequence(0, {last_week} - creation_week)) AS tenure_week"
    )
    activity_since_signup = cohort_activity.filter(
        "creation_week BETWEEN 0 AND week_id"
    )
    return (
        union_by_name(
            observed_counts,
            activity_since_signup.selectExpr(
                "*", "week_id - creation_week AS tenure_week"
            ),
        )
        .groupBy("tenure_week")
        .agg(
            F.sum("count").alias("user_count"),
            (total("question") / F.sum("count")).alias("mean_questions"),
            (total("answer") / F.sum("count")).alias("mean_answers"),
            (total("repsum") / F.sum("count")).alias("mean_repsum"),
        )
    )


def compute_weekly_site_totals(
    users: DataFrame, posts: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute site-wide sign-ups, posts, active and first-time posters, and reputation change for every week."""
    signups = filter_valid_weeks(
        filter_real_users(users).selectExpr("creation_week AS week_id", "1 AS signups")
    )
    rep_changes = filter_valid_weeks(filter_real_users(events)).selectExpr(
        "week_id", "rep_delta AS repsum"
    )
    user_post_counts = (
        filter_valid_weeks(posts.filter(f"NOT user_id <=> {PLACEHOLDER_USER_ID}"))
        .groupBy("user_id", "week_id")
        .agg(
            F.expr(f"count_if(post_type_id = {QUESTION}) AS questions"),
            F.expr(f"count_if(post_type_id = {ANSWER}) AS answers"),
        )
    )
    post_metrics = user_post_counts.withColumn(
        "nth_week", F.row_number().over(user_week_window())
    ).selectExpr(
        "week_id",
        "questions",
        "answers",
        "int(user_id IS NOT NULL) AS active_posters",
        "int(user_id IS NOT NULL AND nth_week = 1) AS first_time_posters",
    )
    metric_columns = (
        "signups",
        "questions",
        "answers",
        "active_posters",
        "first_time_posters",
        "repsum",
    )
    totals = (
        union_by_name(signups, post_metrics, rep_changes)
        .groupBy("week_id")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    totals, last_week = materialize_weeks(totals)
    return (
        users.sparkSession.range(last_week + 1)
        .toDF("week_id")
        .join(totals, "week_id", "left")
        .fillna(0)
    )


def find_posting_streaks(established: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's streaks of consecutive weeks with a question or answer, and the gap before each streak."""
    valid_posts = filter_valid_weeks(
        posts.filter(f"post_type_id IN ({QUESTION}, {ANSWER})")
    )
    active_weeks = filter_by_users(
        valid_posts.groupBy("user_id", "week_id").count(), established
    )
    # Gaps and islands: week_id minus the row number is constant within a streak and increases after each gap.
    streaks = (
        active_weeks.withColumn(
            "idle_so_far", F.col("week_id") - F.row_number().over(user_week_window())
        )
        .groupBy("user_id", "idle_so_far")
        .agg(
            F.min("week_id").alias("first_week"),
            F.max("week_id").alias("last_week"),
            F.sum("count").alias("post_count"),
        )
    )
    return streaks.drop("idle_so_far").selectExpr(
        "*",
        "first_week - 1 - lag(last_week) OVER (PARTITION BY user_id ORDER BY first_week) AS idle_weeks_before",
    )


def compute_survival_curves(
    users: DataFrame, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Compute Kaplan-Meier curves of account lifetime in weeks, separately for established and other users."""
    valid_users = filter_valid_time(
        filter_valid_time(filter_real_users(users), "creation_time"), "last_access_time"
    )
    accounts = valid_users.filter("last_access_time >= creation_time").selectExpr(
        f"IF(reputation >= {min_rep}, 'established', 'other') AS user_group",
        "last_access_week - creation_week AS lifetime_weeks",
        "last_access_week",
    )
    account_counts, max_access_week = materialize_with_metric(
        accounts.groupBy(*accounts.columns).count(), F.max("last_access_week")
    )
    has_churned = F.col("last_access_week") + CHURN_INACTIVITY_WEEKS < F.lit(
        max_access_week
    )
    lifetime_counts = account_counts.groupBy("user_group", "lifetime_weeks").agg(
        total(F.when(has_churned, F.col("count"))).alias("left_count"),
        total(F.when(~has_churned, F.col("count"))).alias("censored_count"),
    )
    risk_table = lifetime_counts.selectExpr(
        "user_group",
        "lifetime_weeks",
        "sum(left_count + censored_count) OVER (PARTITION BY user_group ORDER BY lifetime_weeks DESC) AS at_risk",
        "left_count",
        "censored_count",
    )
    cumulative_window = Window.partitionBy("user_group").orderBy("lifetime_weeks")
    return risk_table.withColumn(
        "survival",
        F.product(F.expr("1 - left_count / at_risk")).over(cumulative_window),
    )
