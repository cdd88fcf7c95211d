"""A small site dataset of edge-case rows. All data is synthetic, including the corrupted text.

User 17, question 1 and one detail page are hot keys: each appears in about a third of the rows that can reference it.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import pairwise

HOST = "https://qa.example"

INVALID_TIMESTAMPS = (
    None,
    "",
    "unknown",
    "2010-02-30T10:15:00.000",
    "2011-13-01 08:00:00Z",
    "2010",
    "10:15",
    "now",
)
INTEGER_EDGE_CASES = (
    None,
    "",
    "n/a",
    "2.0",
    "1e3",
    " +4 ",
    "007",
    "-9223372036854775808",
    "9223372036854775808",
    "1_0",
    "٣",
)
EVENT_TEXTS = (
    ("upvote",) * 6
    + ("downvote", "accept") * 2
    + ("unupvote", "Upvote", " upvote", 'a, "b"', "", "é\nx")
)
TAGS = (
    "<a><b>",
    "<a><a><c#>",
    "<A><b><é><😀>",
    "<b><c#><d>",
    "",
    None,
    "<><x<y>z>",
    "<d>",
)

MALFORMED_DUMP_LINES = (
    '\ufeff<?xml version="1.0" encoding="utf-8"?>\r',
    '<?xml version="1.0"?><row Id="3" />',
    "",
    " \r",
    "<row />",
    '<row Id="2" Note="cut',
    '<row Id="2" Note="this & that" />',
    '<row Id="2" Note="a&nbsp;b" />',
    '<row Id="2" Id="3" />',
    '<row Id="2" /> <row',
    '<row Id="2" /><row Id="3" />',
    '<row Id="2" Note="&#0;" />',
    "<item Id='4' id='lower' Note=' a\tb&#xA;&#x1F600;&amp;lt; ' Big='9223372036854775808'><child Id='5'/></item>",
    '<row Id="x9" Score="2.0" Odd.Name="-0" Empty="" />',
)

MALFORMED_JSON_LINES = (
    "",
    "export: 4096 rows so far",
    '{"UserId": 17, "Text": "upvote", "Delta": 5',
    '{"UserId": 17, "Text": "upvote"} junk',
    '{"UserId": 17, "Text": "upvote"}] junk',
    '{"UserId": 17, "Text": "upvote"}, {"UserId": 17, "Text": "upvote"}',
    '[{"UserId": 17, "Text": "upvote"}]',
    "{'UserId': 17, 'Text': 'upvote'}",
    '{"UserId": "17", "Text": "upvote"}',
    '{"UserId": 17.0, "Text": "upvote"}',
    '{"UserId": 9223372036854775808, "Text": "upvote"}',
    '{"userid": 17, "Text": "upvote"}',
    '{"UserId": 17, "Text": 5}',
    '{"UserId": 17, "Text": null}',
    ' {"Delta": {"a": [1]}, "PostId": 2.0, "Time": true, "UserId": 17, "Text": "r\\u00e9vision", "More": [1]}\r',
)


def day_path(user_id: int, day: int) -> str:
    return f"/ajax/users/{user_id}/rep/day/{day}?sort=post"


def detail_path(detail_id: int) -> str:
    return f"/ajax/users/17/rep/expand/1/{detail_id}?postId=1"


def pagination_path(user_id: int, page: int) -> str:
    return f'/users/{user_id}/na"me\n?tab=reputation&sort=post&page={page}'


def render_page_row(
    text="upvote",
    delta="&#x2B;10",
    timestamp="2008-08-04 10:00:00Z",
    link=None,
    loads=None,
) -> str:
    """Render one page row as HTML, omitting cells whose value is None."""
    anchor = "" if link is None else f'<a href="{link}">a&nbsp;b</a>'
    cells = [
        (delta, f'<td class="rep-left"><i/><span>{delta}</span></td>'),
        (timestamp, f'<td class="rep-time" title="{timestamp}"/>'),
        (text, f'<td class="rep-desc">{text}<b>!</b>tail</td>'),
        (link, f'<td class="rep-link">{anchor}</td>'),
        (
            loads,
            f'<td class="rep-link async-load" data-load-url="{loads}">{anchor}</td>',
        ),
    ]
    return (
        f"<tr><td/>{''.join(cell for value, cell in cells if value is not None)}</tr>"
    )


def render_page(*rows: str) -> str:
    return f"<div><table><tbody>{''.join(rows)}</tbody></table></div>"


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_value, edge_cases):
        return typical_value if self.random() < 0.85 else self.choice(edge_cases)

    def hot(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def user(self) -> int:
        return self.hot(17, range(-2, 34))

    def user_or_none(self) -> int | None:
        return self.mostly(self.user(), (None,))

    def post(self) -> int | None:
        return self.mostly(self.hot(1, range(1, 140)), (None, 9_999))

    def time(self, days: int = 560) -> str | None:
        """Generate a timestamp string. Values often tie or fall near a midnight or half-hour boundary."""
        timestamp = datetime(2008, 7, 20) + timedelta(
            days=self.randrange(days),
            minutes=30 * self.randrange(4),
            milliseconds=self.choice((0, 0, -1, 1)),
        )
        alt_formats = (
            f"{timestamp:%F %T}Z",
            f"{timestamp:%F}",
            f"{timestamp:%FT%T}+05:30",
            f"{timestamp:%F %H:%M}-02:00",
        )
        return self.mostly(
            self.mostly(timestamp.isoformat(timespec="milliseconds"), alt_formats),
            INVALID_TIMESTAMPS,
        )

    def event(self) -> tuple:
        delta = self.mostly(
            str(self.choice((10, 10, 5, -2, 100, 400, -300))), INTEGER_EDGE_CASES
        )
        return (
            self.user(),
            self.time(),
            self.choice(EVENT_TEXTS),
            delta,
            self.choice((1, 2, 2, None)),
            self.post(),
        )

    def markup(self) -> str:
        def generate_row() -> str:
            links = (
                None,
                "",
                "/questions/5/x",
                "/questions/5/x/6#6",
                "/help#12",
                "/tags/questions/7",
                "/q#6a",
            )
            load_url = self.mostly(
                detail_path(self.hot(1, range(9))), (day_path(17, 1), "")
            )
            is_group = self.random() < 0.3
            return render_page_row(
                self.mostly(
                    "2 events" if is_group else "upvote",
                    (None, "", "bonus", "many events", " accept "),
                ),
                self.mostly("&#x2B;10", (None, "", "n/a", "-2", "20")),
                self.time(),
                self.choice(links),
                load_url if is_group else None,
            )

        return self.mostly(
            render_page(*(generate_row() for _ in range(self.randrange(1, 5)))),
            ("", "<div><table>", render_page()),
        )

    def path(self) -> str:
        user_id = self.choice((1, 2, 3, 17))
        start_path = f"/users/{user_id}/?tab=reputation"
        page_path = pagination_path(user_id, self.choice((1, 2, 11)))
        return self.choice(
            (
                start_path,
                page_path,
                detail_path(self.randrange(9)),
                *[day_path(user_id, self.randrange(8))] * 3,
            )
        )


def _generate_users(rng: _RandomDataGenerator) -> list[tuple]:
    reputations = (None, 1, 999, 1_000, 1_000, 5_000, 9_999, 10_000, 50_000)
    return [
        (
            user_id,
            5_000 if user_id in (-2, -1, 17, 30) else rng.choice(reputations),
            rng.time(300),
            rng.time(),
            "007",
        )
        for user_id in range(-2, 32)
    ]


def _generate_posts(rng: _RandomDataGenerator) -> list[tuple]:
    """Generate posts. IDs 1-40 are mostly questions, user 30 has no posts, and users 50+ form separate graph components."""
    posts = []
    for post_id in range(1, 400):
        post_type = (
            rng.mostly(1 if post_id <= 40 else 2, (None, 1, 2, 5)) if post_id > 1 else 1
        )
        owner_id = rng.mostly(rng.hot(17, range(-2, 29)), (None, 33))
        parent_id = (
            post_id - 40
            if post_id <= 80
            else rng.mostly(rng.hot(1, range(1, 45)), (None, 9_999))
        )
        created_at = rng.time(rng.choice((9, 560, 560)))
        posts.append(
            (
                post_id,
                post_type,
                owner_id,
                created_at,
                parent_id,
                rng.mostly(post_id + 40, (None, 99)),
                0,
                "7",
                rng.choice(TAGS),
            )
        )
    for i, (asker, answerer) in enumerate(
        [(50, 51), (51, 50), (52, 53), (53, 54), (54, 52), (55, 56)]
    ):
        posts += [
            (500 + i, 1, asker, rng.time()),
            (600 + i, 2, answerer, rng.time(), 500 + i),
        ]
    # A question with a null owner, answered every 2 hours from 2 hours before its creation until 26 hours after.
    asked_at = datetime(2009, 1, 1, 12)
    posts.append((700, 1, None, str(asked_at)))
    posts += [
        (710 + hours, 2, 17, str(asked_at + timedelta(hours=hours)), 700)
        for hours in range(-2, 28, 2)
    ]
    return posts


def _events(rng: _RandomDataGenerator) -> list[tuple]:
    """Generate random events with duplicates, plus eight equal weekly losses after which an inactive week is a spike."""
    events = [rng.event() for _ in range(1_500)]
    losses = [
        (30, f"{datetime(2010, 6, 1) + timedelta(weeks=week):%F}", "removed", "-60")
        for week in range(8)
    ]
    return events + events[:100] + losses


def _generate_dump_lines(rng: _RandomDataGenerator) -> list[tuple]:
    record_factories = {
        "Users": lambda: {
            "Id": rng.user(),
            "Reputation": rng.choice((5, 1_000, 7_000)),
            "DisplayName": " 007 ",
        },
        "Posts": lambda: {
            "Id": rng.post(),
            "PostTypeId": rng.choice((1, 2, 5)),
            "OwnerUserId": rng.user(),
            "Title": "7",
            "Tags": "&lt;a&gt;&lt;b&gt;",
        },
        "PostHistory": lambda: {
            "Id": rng.randrange(380, 430),
            "PostId": rng.post(),
            "Comment": "&quot;é&quot;",
        },
        "Votes": lambda: {
            "Id": rng.hot(1, range(40)),
            "PostId": rng.post(),
            "VoteTypeId": rng.randrange(5),
        },
        "Badges": lambda: {"Id": rng.randrange(9)},
    }
    lines = []
    for table, make_record in record_factories.items():
        texts = [
            f"<{table.lower()}>",
            f" </{table.lower()}>\r",
            "</other>",
            *MALFORMED_DUMP_LINES,
        ]
        for _ in range(60):
            fields = {
                name: rng.mostly(value, INTEGER_EDGE_CASES)
                for name, value in make_record().items()
            }
            fields |= {
                "CreationDate": rng.time(60),
                "Body": "b",
                "AboutMe": "a",
                "Text": "t",
            }
            attributes = " ".join(
                f'{name}="{value}"'
                for name, value in fields.items()
                if value is not None
            )
            texts.append(f"  <row {attributes} />\r")
        lines += [(table, text) for text in rng.sample(texts, len(texts))]
    return [(line_number, *line) for line_number, line in enumerate(lines)]


def _generate_export_lines(rng: _RandomDataGenerator) -> list[tuple]:
    keys = ("UserId", "Time", "Text", "Delta", "PostTypeId", "PostId")
    texts = [
        json.dumps(dict(zip(keys, rng.event(), strict=True))).replace('"10"', "10")
        for _ in range(150)
    ]
    return [
        (line_number, rng.choice((1, 2, 4)), text)
        for line_number, text in enumerate([*texts * 2, *MALFORMED_JSON_LINES])
    ]


def _generate_urls(rng: _RandomDataGenerator) -> list[tuple]:
    urls = [
        (f"{HOST}/ajax/no-user", 5, True, render_page(render_page_row())),
        (f"{HOST}/ajax/lost", 30, True, None),
        (f"{HOST}/users/4/?tab=reputation", 4, False, None),
        # Duplicate and nested event groups whose links form a cycle.
        (
            HOST + day_path(5, 1),
            5,
            True,
            render_page(
                *[render_page_row("2 events", "20", loads=detail_path(20))] * 5
            ),
        ),
        (
            HOST + detail_path(20),
            5,
            True,
            render_page(render_page_row(link="/questions/8", loads=detail_path(21))),
        ),
        (
            HOST + detail_path(21),
            5,
            True,
            render_page(render_page_row(link="#9", loads=day_path(5, 1))),
        ),
    ]
    for path in sorted({detail_path(1), *(rng.path() for _ in range(45))}):
        is_downloaded = rng.random() < 0.75
        content = (rng.markup() if "/ajax/" in path else "") if is_downloaded else None
        urls.append((HOST + path, rng.user_or_none(), is_downloaded, content))
    return urls


def _generate_responses(rng: _RandomDataGenerator) -> list[tuple]:
    responses = []
    for _ in range(150):
        path = rng.hot(day_path(17, 1), [rng.path()])
        links = " ".join(f'<a href="{rng.path()}">' for _ in range(4))
        body = (
            rng.markup()
            if "/ajax/" in path
            else rng.mostly(links, (links.replace("&", "&amp;"),))
        )
        fetched_at = datetime(2012, 10, 6, 16) + timedelta(
            seconds=rng.choice((0, 0.5, 900, 1799.9, 36_000, 37_800))
        )
        status = rng.choice((200, 200, 200, 304, 404, 400, 429, 500, None))
        responses.append(
            (
                HOST + path,
                rng.user_or_none(),
                fetched_at,
                status,
                rng.mostly(body, (None, "")),
            )
        )
    # A chain of links from a pending start URL, which takes several crawl rounds to follow.
    chain = [
        "/users/4/?tab=reputation",
        pagination_path(4, 2),
        pagination_path(4, 3),
        day_path(4, 1),
    ]
    responses += [
        (HOST + path, 9, fetched_at, 200, f"{link} {rng.path()}")
        for path, link in pairwise(chain)
    ]
    return responses + responses[:20]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    start_lines = (
        "1",
        " 2\r",
        "2",
        "002",
        "+3",
        "17",
        "-5",
        *(text for text in INTEGER_EDGE_CASES if text is not None),
    )
    return {
        "site_users": _generate_users(rng),
        "site_posts": _generate_posts(rng),
        "site_votes": [
            (
                vote_id,
                rng.post(),
                rng.choice((1, 2, 2, 3, 5, None)),
                rng.time(),
                rng.choice((None, rng.user())),
            )
            for vote_id in range(400)
        ],
        "post_history": [
            (
                history_id,
                rng.choice((2, 4, 5, 6, 10, 11, None)),
                rng.post(),
                rng.time(12),
                rng.user_or_none(),
            )
            for history_id in range(400)
        ],
        "rep_events": _events(rng),
        "dump_lines": _generate_dump_lines(rng),
        "rep_json_lines": _generate_export_lines(rng),
        "start_lines": list(enumerate(start_lines)),
        "crawl_urls": _generate_urls(rng),
        "crawl_responses": _generate_responses(rng),
    }
