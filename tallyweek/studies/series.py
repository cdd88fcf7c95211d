"""Time-series statistics over the weekly panel.

All-zero weeks do not contribute to sums, so correlations and regressions aggregate the sparse cells
and use the panel dimensions only for observation counts.
"""

from fractions import Fraction
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.frames import create_small_df
from tallyweek.operators.panel import Panel
from tallyweek.operators.weekly import METRICS, POST_METRICS, user_week_window

SMOOTHING_WEEKS = 4
HALF_LIFE_WEEKS = 4
MAX_LAG_WEEKS = 4
FEEDBACK_TERMS = ("answer", "a_upvote", "a_downvote", "a_accept")


def smooth_weekly_metrics(panel: Panel) -> DataFrame:
    """Compute trailing moving averages of answers and gain, and an exponentially decayed answer count.

    The decayed count is computed for active weeks only, then carried forward with decay through inactive weeks.
    """
    history = F.expr(
        "collect_list(IF(answer > 0 AND week_id >= 0, struct(week_id, answer), NULL))"
    )
    decay_term = f"past.answer * pow(0.5, (week_id - past.week_id) / {HALF_LIFE_WEEKS})"
    cells = panel.cells().withColumn("history", history.over(user_week_window()))
    cells = cells.withColumn(
        "level",
        F.expr(f"aggregate(history, 0D, (level, past) -> level + {decay_term})"),
    )
    trailing_window = user_week_window().rowsBetween(1 - SMOOTHING_WEEKS, 0)
    return panel.filled(cells.drop("history")).select(
        "user_id",
        "week_id",
        F.avg("answer").over(trailing_window).alias("answer_mean"),
        F.avg("repsum").over(trailing_window).alias("repsum_mean"),
        F.expr(
            f"IF(idle_weeks < 0, 0D, level * pow(0.5, idle_weeks / {HALF_LIFE_WEEKS})) AS answer_decayed"
        ),
    )


def compute_lagged_correlations(
    panel: Panel, max_lag: int = MAX_LAG_WEEKS
) -> DataFrame:
    """Compute the Pearson correlation of each metric with the same user's later questions and answers, per lag."""
    future_posts = F.expr("collect_list(struct(week_id, struct(question, answer)))")
    cells = panel.cells().filter("week_id >= 0")
    lagged = cells.withColumn(
        "coming",
        F.map_from_entries(
            future_posts.over(user_week_window().rangeBetween(1, max_lag))
        ),
    ).selectExpr("*", f"explode(sequence(1, {max_lag})) AS lag_weeks")

    # A cell counts as the lead or follow observation only if its paired week is within the panel bounds.
    roles = [
        ("lead", f"week_id + lag_weeks <= {panel.last_week}", name) for name in METRICS
    ]
    roles += [("follow", "week_id >= lag_weeks", name) for name in POST_METRICS]
    sums = [
        f"sum(IF({cond}, double({name}), 0)) AS {role}_{name}"
        for role, cond, name in roles
    ]
    sums += [
        f"sum(IF({cond}, double({name}) * {name}, 0)) AS {role}_{name}_squared"
        for role, cond, name in roles
    ]
    pairs = list(product(METRICS, POST_METRICS))
    sums += [
        f"sum(double({x}) * coming[week_id + lag_weeks].{y}) AS {x}_times_{y}"
        for x, y in pairs
    ]
    lags = panel.activity.sparkSession.range(1, max_lag + 1).selectExpr(
        "int(id) AS lag_weeks"
    )
    by_lag = lags.join(
        lagged.groupBy("lag_weeks").agg(*map(F.expr, sums)), "lag_weeks", "left"
    ).fillna(0)

    stack_args = ", ".join(
        f"'{x}', '{y}', lead_{x}, lead_{x}_squared, follow_{y}, follow_{y}_squared, {x}_times_{y}"
        for x, y in pairs
    )
    moments = by_lag.selectExpr(
        "lag_weeks",
        f"{panel.poster_count()}L * greatest({panel.week_count} - lag_weeks, 0) AS n",
        f"stack({len(pairs)}, {stack_args}) AS (lead_metric, follow_metric, x, xx, y, yy, xy)",
    )
    return moments.selectExpr(
        "lead_metric",
        "follow_metric",
        "lag_weeks",
        "n AS pair_count",
        "try_divide(n * xy - x * y, sqrt((n * xx - x * x) * (n * yy - y * y))) AS correlation",
    )


def fit_feedback_regression(panel: Panel) -> DataFrame:
    """Fit an OLS regression of next week's answers on this week's answers and feedback, with user fixed effects.

    A per-user intercept is equivalent to demeaning each user's values. The panel is balanced, so scaling the
    demeaned normal equations by the observations per user gives integer entries. One aggregation computes
    them exactly, so the singularity check needs no numerical tolerance.
    """
    obs_per_user = max(panel.last_week, 0)
    next_answer = F.coalesce(
        F.sum("answer").over(user_week_window().rangeBetween(1, 1)), F.lit(0)
    )
    with_next_answer = panel.cells().withColumn("next_answer", next_answer)
    cells = with_next_answer.selectExpr(
        "user_id",
        "next_answer",
        "IF(week_id > 0, answer, 0) AS as_outcome",
        *(
            f"IF(week_id >= 0 AND week_id < {obs_per_user}, {term}, 0) AS {term}"
            for term in FEEDBACK_TERMS
        ),
    )
    pairs = [
        *combinations_with_replacement(FEEDBACK_TERMS, 2),
        *product(FEEDBACK_TERMS, ["next_answer"]),
    ]
    user_sums = cells.groupBy("user_id").agg(
        F.expr("sum(as_outcome) AS next_answer"),
        *(F.expr(f"sum({term}) AS {term}") for term in FEEDBACK_TERMS),
        *(
            F.expr(f"sum(CAST({a} AS decimal(20)) * {b}) AS {a}_times_{b}")
            for a, b in pairs
        ),
    )
    demeaned_exprs = [
        f"sum({obs_per_user} * {a}_times_{b} - CAST({a} AS decimal(20)) * {b})"
        for a, b in pairs
    ]
    user_count, *sums = user_sums.selectExpr("count(*)", *demeaned_exprs).first()
    cross_products = {
        frozenset(pair): int(value or 0)
        for pair, value in zip(pairs, sums, strict=True)
    }
    equations = [
        [cross_products[frozenset((a, b))] for b in (*FEEDBACK_TERMS, "next_answer")]
        for a in FEEDBACK_TERMS
    ]
    slopes = _solve_normal_equations(equations) or [None] * len(FEEDBACK_TERMS)
    counts = (user_count * obs_per_user, user_count if obs_per_user else 0)
    return create_small_df(
        panel.activity.sparkSession,
        [
            (term, slope, *counts)
            for term, slope in zip(FEEDBACK_TERMS, slopes, strict=True)
        ],
        "term string, coefficient double, observation_count bigint, user_count bigint",
    )


def _solve_normal_equations(equations: list[list[int]]) -> list[float] | None:
    """Solve normal equations (an augmented matrix) by Gauss-Jordan elimination.

    Return None on a zero pivot, which for normal equations means the system is singular.
    """
    rows = [[Fraction(value) for value in equation] for equation in equations]
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return None
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [
                value - row[i] * coeff
                for value, coeff in zip(row, pivot_row, strict=True)
            ]
            for row in rows
        ]
        rows[i] = pivot_row
    return [float(row[-1]) for row in rows]
