"""Row-by-row Python reference implementations of logic that SQL cannot express, favoring clarity over speed."""

import re
from collections import defaultdict, namedtuple
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.odd_site import HOST

PageRow = namedtuple(
    "PageRow", "change_text rep_time rep_text link load_url", defaults=[None] * 5
)
Url = namedtuple("Url", "url user_id downloaded content fetch_round")


def integer(text: str | None) -> int | None:
    if (
        text is not None
        and re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
        and abs(int(text)) < 2**63
    ):
        return int(text)
    return None


def time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def week(text: str | None) -> int:
    """Return the week index of a timestamp string, or -1 if it is unparseable or before week 0."""
    timestamp = time(text)
    return (
        max((timestamp - datetime(2008, 7, 27)) // timedelta(weeks=1), -1)
        if timestamp
        else -1
    )


def is_person(user_id: int | None) -> bool:
    return user_id not in (None, -1)


def established(site) -> set[int]:
    return {
        user.user_id
        for user in site.rows("site_users")
        if (user.reputation or 0) >= 1000
    } - {-1}


def parse_element(markup: str) -> minidom.Element | None:
    try:
        return minidom.parseString(markup).documentElement
    except ExpatError:
        return None


def record(line: str) -> dict[str, str] | None:
    root = parse_element(line)
    return None if root is None else dict(root.attributes.items())


def records(site, table: str) -> list[tuple[int, dict[str, str]]]:
    lines = sorted(line for line in site.rows("dump_lines") if line.dump_table == table)
    return [
        (line.line_id, fields)
        for line in lines
        if (fields := record(line.line_text)) is not None
    ]


def get_latest_records(site, table: str) -> dict[int, dict[str, str]]:
    records_by_id = {
        integer(fields.get("Id")): fields for _, fields in records(site, table)
    }
    records_by_id.pop(None, None)
    return records_by_id


def integers(fields: dict[str, str], field_names: str) -> list[int | None]:
    return [integer(fields.get(name)) for name in field_names.split()]


def _child_elements(*parents: minidom.Element) -> list[minidom.Element]:
    return [
        node
        for parent in parents
        for node in parent.childNodes
        if node.nodeType == node.ELEMENT_NODE
    ]


def _leading_text(node: minidom.Element | None) -> str | None:
    leading_nodes = takewhile(
        lambda child: child.nodeType != child.ELEMENT_NODE,
        node.childNodes if node else (),
    )
    return (
        "".join(
            child.data for child in leading_nodes if isinstance(child, minidom.Text)
        )
        or None
    )


def _get_attribute(node: minidom.Element | None, name: str) -> str | None:
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def _parse_cell_fields(cell: minidom.Element) -> dict:
    css_class = cell.getAttribute("class")
    last_child = next(reversed(_child_elements(cell)), None)
    candidate_fields = {
        "change_text": (css_class == "rep-left", _leading_text(last_child)),
        "rep_time": (css_class == "rep-time", _get_attribute(cell, "title")),
        "rep_text": (css_class == "rep-desc", _leading_text(cell)),
        "link": (css_class.startswith("rep-link"), _get_attribute(last_child, "href")),
        "load_url": (
            re.match("rep-link.*async-load", css_class),
            _get_attribute(cell, "data-load-url"),
        ),
    }
    return {
        name: value for name, (applies, value) in candidate_fields.items() if applies
    }


def parse_page_rows(content: str) -> list[PageRow] | None:
    root = parse_element(content.replace("&", ""))
    if root is None:
        return None
    rows = _child_elements(*_child_elements(*_child_elements(root)))
    return [
        PageRow(
            **dict(
                item
                for cell in _child_elements(row)
                for item in _parse_cell_fields(cell).items()
            )
        )
        for row in rows
    ]


def parse_pages(url_rows) -> dict[str, list[PageRow]]:
    return {
        row.url: parse_page_rows(row.content) or []
        for row in url_rows
        if "/ajax/" in row.url and row.content is not None
    }


def parse_rep_delta(row: PageRow) -> int | None:
    return integer((row.change_text or "").replace("#x2B;", "+"))


def is_event(row: PageRow) -> bool:
    return row.rep_text is not None and not row.rep_text.endswith(" events")


def resolve_detail_rows(
    pages: dict[str, list[PageRow]], url: str, group_row: PageRow
) -> list[PageRow]:
    detail_rows, stack = [], [(group_row, {url})]
    while stack:
        parent, ancestor_urls = stack.pop()
        if (
            parent.load_url is not None
            and (detail_url := HOST + parent.load_url) not in ancestor_urls
        ):
            detail_rows += [
                row._replace(link=parent.link or row.link)
                for row in pages.get(detail_url, ())
            ]
            stack += [
                (row, ancestor_urls | {detail_url}) for row in pages.get(detail_url, ())
            ]
    return detail_rows


def extract_page_events(url_rows) -> list[tuple]:
    pages, events = parse_pages(url_rows), []
    for url in (url for url in pages if "/expand/" not in url):
        user_match = re.search(r"/users/([0-9]+)", url)
        expanded_rows = pages[url] + [
            row
            for group_row in pages[url]
            for row in resolve_detail_rows(pages, url, group_row)
        ]
        for row in filter(is_event, expanded_rows):
            post_match = re.fullmatch(
                r".*#([0-9]+)|/questions/([0-9]+).*", row.link or "", re.DOTALL
            )
            post_type_and_id = (
                (3 - post_match.lastindex, int(post_match[post_match.lastindex]))
                if post_match
                else (None, None)
            )
            events.append(
                (
                    user_match and int(user_match[1]),
                    row.rep_time,
                    row.rep_text,
                    parse_rep_delta(row),
                    *post_type_and_id,
                )
            )
    return events


def select_response_bodies(responses) -> dict[str, str]:
    accepted_by_url = defaultdict(list)
    for response in responses:
        if response.status is not None and (
            response.status < 400 or response.status == 404
        ):
            accepted_by_url[response.url].append(
                (response.fetched_at, response.status, response.body or "")
            )
    return {url: min(candidates)[2] for url, candidates in accepted_by_url.items()}


def extract_links(body: str) -> list[str]:
    patterns = (
        r"/ajax/users/\d+/rep/day/\d+\?sort=post",
        r"/ajax/users/\d+/rep/expand/\d+/\d+\?postId=\d+",
        r"/users/\d+/[^?]*\?tab=reputation&sort=post&page=\d+",
    )
    return [
        HOST + path
        for pattern in patterns
        for path in re.findall(pattern, body, re.ASCII)
        if path[-6:] != "page=1"
    ]


def run_crawl_round(url_rows, responses) -> list[Url]:
    rows_by_url = {
        row.url: Url(*row, 0 if row.downloaded else None) for row in url_rows
    }
    bodies = select_response_bodies(responses)
    fetch_round = 0
    while fetched_rows := [
        row for row in rows_by_url.values() if not row.downloaded and row.url in bodies
    ]:
        fetch_round += 1
        user_ids_by_link = defaultdict(set)
        for row in fetched_rows:
            rows_by_url[row.url] = Url(
                row.url,
                row.user_id,
                True,
                bodies[row.url] if "/ajax/" in row.url else "",
                fetch_round,
            )
            for link in extract_links(bodies[row.url]):
                user_ids_by_link[link].add(row.user_id)
        for link, user_ids in user_ids_by_link.items():
            rows_by_url.setdefault(
                link, Url(link, min(user_ids - {None}, default=None), False, None, None)
            )
    return list(rows_by_url.values())


def build_answer_edges(site) -> list[tuple[int, int]]:
    posts = site.rows("site_posts")
    question_owners = {
        post.post_id: post.owner_user_id for post in posts if post.post_type_id == 1
    }
    edges = [
        (question_owners.get(post.parent_id), post.owner_user_id)
        for post in posts
        if post.post_type_id == 2
    ]
    return [edge for edge in edges if all(map(is_person, edge)) and edge[0] != edge[1]]
