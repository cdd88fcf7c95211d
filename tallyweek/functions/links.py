"""URL helpers for the reputation crawl: link discovery, page classification and ID extraction."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweek.functions.values import ColumnOrName, as_column, matches, parse_integer
from tallyweek.site import ANSWER, BASE_URL, QUESTION

# Paths to crawl, keyed by link kind and captured in group 1. The pager pattern's second alternative skips
# text in which no pager link can start, which keeps matching linear in time.
LINK_PATTERNS = {
    "day": r"(/ajax/users/\d+/rep/day/\d+\?sort=post)",
    "detail": r"(/ajax/users/\d+/rep/expand/\d+/\d+\?postId=\d+)",
    "pager": r"(/users/\d+/[^?]*+\?tab=reputation&sort=post&page=\d+)|/users/\d+/[^?]*+",
}

# Exclude empty paths and pagination links to page 1, which duplicates the start page.
_FOLLOWABLE_LINK_PATTERN = r"(?s)\A.++(?<!page=1)"

# Patterns for extracting IDs from URLs and links.
_USER_ID_PATTERN = r"/users/(\d+)"
_ANSWER_ID_PATTERN = r"#(\d+)\z"
_QUESTION_ID_PATTERN = r"\A/questions/(\d+)"


def start_url(user_id: ColumnOrName, base_url: str = BASE_URL) -> Column:
    """Build the seed URL for a user's crawl."""
    return F.concat(F.lit(f"{base_url}/users/"), user_id, F.lit("/?tab=reputation"))


def is_event_page(url: ColumnOrName) -> Column:
    """Check whether the URL is a day or detail page, the only pages whose content is stored."""
    return F.contains(url, F.lit("/ajax/"))


def is_detail_page(url: ColumnOrName) -> Column:
    """Check whether the page lists one group's events. Such a page counts only if a parent row references it."""
    return F.contains(url, F.lit("/expand/"))


def is_accepted(status: ColumnOrName) -> Column:
    """Check whether an HTTP status marks a fetch as complete. This includes 404, since retrying would not help."""
    status_code = as_column(status)
    return F.coalesce((status_code < 400) | (status_code == 404), F.lit(False))


def find_links(
    body: ColumnOrName,
    base_url: str = BASE_URL,
    patterns: Mapping[str, str] = LINK_PATTERNS,
) -> Column:
    """Extract links from the raw ``body`` as an array of (link_url, link_kind), including duplicates."""

    def extract_links(kind: str) -> Column:
        paths = F.regexp_extract_all(body, F.lit(patterns[kind]), 1)
        return F.transform(
            F.filter(paths, lambda path: matches(path, _FOLLOWABLE_LINK_PATTERN)),
            lambda path: F.named_struct(
                F.lit("link_url"),
                F.concat(F.lit(base_url), path),
                F.lit("link_kind"),
                F.lit(kind),
            ),
        )

    return F.concat(*map(extract_links, patterns))


def extract_user_id(url: ColumnOrName) -> Column:
    """Return the first user ID in the URL, or null if there is none."""
    return parse_integer(F.regexp_extract(url, _USER_ID_PATTERN, 1))


def user_shard(user_id: ColumnOrName) -> Column:
    return F.shiftright(user_id, 6)


def url_shard(url: ColumnOrName) -> Column:
    """Return a shard key shared by adjacent user IDs. The crawl proceeds by user, so their pages arrive together."""
    return F.coalesce(
        user_shard(F.regexp_extract(url, _USER_ID_PATTERN, 1).try_cast("bigint")),
        F.xxhash64(url),
    )


def extract_post_type(link: ColumnOrName) -> Column:
    """Return ``ANSWER`` for links with a numeric fragment and ``QUESTION`` for other question links."""
    return (
        F.when(matches(link, _ANSWER_ID_PATTERN), ANSWER)
        .when(matches(link, _QUESTION_ID_PATTERN), QUESTION)
        .cast("bigint")
    )


def extract_post_id(link: ColumnOrName) -> Column:
    """Return the ID of the linked post, as classified by ``extract_post_type``, or null if there is none."""
    answer_id = F.nullif(F.regexp_extract(link, _ANSWER_ID_PATTERN, 1), F.lit(""))
    question_id = F.nullif(F.regexp_extract(link, _QUESTION_ID_PATTERN, 1), F.lit(""))
    return F.coalesce(answer_id, question_id).try_cast("bigint")
