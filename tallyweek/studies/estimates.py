"""Approximate aggregations and sampling whose state stays small regardless of user count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import filter_valid_weeks, filter_real_users
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.weekly import materialize_weeks, weekly_gains

# HyperLogLog sketches of 2^14 buckets have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_WEEKS_PER_YEAR = 52

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Reputation bands in descending order: (name, minimum reputation, sampling fraction).
SAMPLING_STRATA = (("high", 10_000, 1.0), ("middle", 1_000, 0.25), ("low", None, 0.05))
_NUM_HASH_BUCKETS = 1_000_000


def estimate_active_users(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate distinct active users per week, over trailing 4- and 52-week windows, and to date.

    A single scan builds one HLL sketch per week. Each sketch is replicated to the 52 weeks whose windows include
    it, and each merged yearly sketch to all later weeks. Overlap is safe because sketch union is idempotent.
    """
    activity = union_by_name(
        *(
            filter_valid_weeks(filter_real_users(df)).select("user_id", "week_id")
            for df in (posts, events)
        )
    )
    weekly_sketches, last_week = materialize_weeks(
        activity.distinct()
        .groupBy("week_id")
        .agg(F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    year_end = F.expr(
        f"(week_id div {_WEEKS_PER_YEAR} + 1) * {_WEEKS_PER_YEAR} AS year_end"
    )
    yearly_sketches = weekly_sketches.groupBy(year_end).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    replicated = union_by_name(
        posts.sparkSession.range(last_week + 1).toDF("week_id"),
        weekly_sketches.selectExpr(
            "sketch",
            f"posexplode(sequence(week_id, least(week_id + {_WEEKS_PER_YEAR - 1}, {last_week}))) AS (age, week_id)",
        ),
        yearly_sketches.filter(f"year_end <= {last_week}").selectExpr(
            "sketch", f"explode(sequence(year_end, {last_week})) AS week_id"
        ),
    )
    windows = {
        f"users_{weeks}w": f"age < {weeks}" for weeks in (1, 4, _WEEKS_PER_YEAR)
    } | {"users_to_date": "true"}
    estimate_sql = "hll_sketch_estimate(hll_union_agg(IF({1}, sketch, NULL))) AS {0}"
    return replicated.groupBy("week_id").agg(
        *(F.expr(estimate_sql.format(*window)) for window in windows.items())
    )


def estimate_gain_quantiles(events: DataFrame) -> DataFrame:
    """Return the weekly count of real users with an event and the approximate p50, p90 and p99 of their gains."""
    weekly_stats = (
        weekly_gains(filter_real_users(events))
        .groupBy("week_id")
        .agg(
            F.count("*").alias("user_count"),
            F.percentile_approx("repsum", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "gains"
            ),
        )
    )
    return weekly_stats.selectExpr(
        "week_id", "user_count", "gains[0] AS p50", "gains[1] AS p90", "gains[2] AS p99"
    )


def sample_users_stratified(users: DataFrame, seed: int = 0) -> DataFrame:
    """Sample real users stratified by reputation band, adding rep_band and an inverse-probability sample_weight.

    Selection is based on a hash of the seed and user ID, so it is stable when other users are added or removed.
    """
    when_clauses = " ".join(
        f"WHEN reputation {'IS NOT NULL' if min_reputation is None else f'>= {min_reputation}'} "
        f"THEN struct('{name}' AS name, {fraction}D AS chance)"
        for name, min_reputation, fraction in SAMPLING_STRATA
    )
    stratified = filter_real_users(users).selectExpr(
        "*", f"CASE {when_clauses} END AS band"
    )
    sampled = stratified.filter(
        f"pmod(xxhash64({seed}L, user_id), {_NUM_HASH_BUCKETS}) < band.chance * {_NUM_HASH_BUCKETS}"
    )
    return sampled.selectExpr(
        *users.columns, "band.name AS rep_band", "1 / band.chance AS sample_weight"
    )
