"""Question outcomes and tag metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.times import SECOND, periods_between
from tallyweek.functions.values import parse_tags, total
from tallyweek.operators.facts import answers, filter_valid_weeks, questions
from tallyweek.operators.frames import union_by_name
from tallyweek.runtime.scratch import materialize_with_metric
from tallyweek.site import CLOSED, EDIT_TYPES, REOPENED

# Minimum fraction of all questions a tag pair must appear on to count as frequent.
MIN_PAIR_SUPPORT = 0.002


def compute_question_outcomes(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each question's answer and edit counts, time to first answer, and accepted and closed status.

    Answers and history are aggregated to one row per question before the joins.
    """
    answer_posts = answers(posts).selectExpr(
        "parent_id AS post_id", "post_id AS answer_id", "created_at AS at"
    )
    answer_stats = answer_posts.groupBy("post_id").agg(
        F.expr("count(*) AS answer_count"),
        F.expr("min(struct(at, answer_id)) FILTER (WHERE at IS NOT NULL) AS first"),
    )
    accepted_answer_ids = questions(posts).selectExpr(
        "post_id", "accepted_answer_id AS answer_id", "true AS has_accepted"
    )
    accepted_answers = accepted_answer_ids.join(
        answer_posts, ["post_id", "answer_id"], "left_semi"
    )
    edit_types_sql = ", ".join(map(str, EDIT_TYPES))
    history_stats = (
        history.filter(f"history_type_id IN ({edit_types_sql}, {CLOSED}, {REOPENED})")
        .groupBy("post_id")
        .agg(
            F.expr(f"count_if(history_type_id IN ({edit_types_sql})) AS edit_count"),
            F.expr(
                f"""max(struct(created_at, history_id, history_type_id))
                    FILTER (WHERE history_type_id IN ({CLOSED}, {REOPENED}) AND created_at IS NOT NULL) AS ruling"""
            ),
        )
    )
    return (
        questions(posts)
        .join(answer_stats, "post_id", "left")
        .join(accepted_answers, "post_id", "left")
        .join(history_stats, "post_id", "left")
        .withColumn(
            "first_answer_seconds", periods_between("created_at", "first.at", SECOND)
        )
        .selectExpr(
            "post_id",
            "coalesce(answer_count, 0) AS answer_count",
            "first.answer_id AS first_answer_id",
            "first_answer_seconds",
            "has_accepted IS NOT NULL AS has_accepted",
            "coalesce(edit_count, 0) AS edit_count",
            f"ruling.history_type_id <=> {CLOSED} AS is_closed",
        )
    )


def compute_weekly_tag_metrics(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Sum questions, answers and reputation change by tag and week. Answers and events inherit their question's tags.

    Metrics are pre-aggregated by post and week before each join, and tags are exploded only at the end.
    """
    question_posts = questions(posts).withColumn("question_id", F.col("post_id"))
    answer_posts = answers(posts).withColumn("question_id", F.col("parent_id"))
    rep_changes = (
        filter_valid_weeks(events)
        .groupBy("post_id", "week_id")
        .agg(F.sum("rep_delta").alias("repsum"))
    )
    activity = union_by_name(
        filter_valid_weeks(question_posts).selectExpr(
            "question_id", "week_id", "1 AS questions"
        ),
        filter_valid_weeks(answer_posts).selectExpr(
            "question_id", "week_id", "1 AS answers"
        ),
        rep_changes.join(
            union_by_name(question_posts, answer_posts).select(
                "post_id", "question_id"
            ),
            "post_id",
        ),
    )
    agg_exprs = [total(name).alias(name) for name in ("questions", "answers", "repsum")]
    question_metrics = activity.groupBy("question_id", "week_id").agg(*agg_exprs)
    tagged_metrics = question_metrics.join(
        question_posts.select("question_id", "tags"), "question_id"
    )
    return (
        tagged_metrics.withColumn("tag", F.explode(parse_tags("tags")))
        .groupBy("tag", "week_id")
        .agg(*agg_exprs)
    )


def find_frequent_tag_pairs(
    posts: DataFrame, min_support: float = MIN_PAIR_SUPPORT
) -> DataFrame:
    """Return tag pairs that co-occur on at least a ``min_support`` fraction of questions, with exact counts.

    Questions with identical tags are grouped, and infrequent tags are removed first (Apriori pruning). This
    leaves only a few frequent tags per question to pair, and the pairs are partially aggregated within tasks.
    """
    tag_sets, question_count = materialize_with_metric(
        questions(posts).groupBy("tags").count(), total("count")
    )
    is_frequent = f"question_count >= {min_support}BD * {question_count}"
    exploded_tags = tag_sets.withColumn("tag", F.explode(parse_tags("tags")))
    frequent_tags = (
        exploded_tags.groupBy("tag")
        .agg(F.sum("count").alias("question_count"))
        .filter(is_frequent)
    )
    # The array size is bounded by the average number of tags per question divided by min_support.
    frequent_tag_array = frequent_tags.agg(F.collect_list("tag")).scalar()
    candidates = tag_sets.select(
        "count", parse_tags("tags").alias("own"), frequent_tag_array.alias("common")
    )
    pruned_tag_sets = candidates.selectExpr(
        "count", "sort_array(filter(own, tag -> array_contains(common, tag))) AS kept"
    )
    pairs = pruned_tag_sets.selectExpr(
        "count", "kept", "posexplode(kept) AS (place, tag_a)"
    ).selectExpr(
        "count", "tag_a", "explode(slice(kept, place + 2, size(kept))) AS tag_b"
    )
    return (
        pairs.groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("question_count"))
        .filter(is_frequent)
    )
