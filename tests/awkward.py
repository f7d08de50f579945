"""A small synthetic dataset of edge cases: ties, nulls, duplicates and deliberately malformed lines.

The data is skewed, with a third of the rows in one account. Values are drawn from short lists so that they collide often.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.builders import write_dataset

_START_TIME = datetime(2024, 2, 26, tzinfo=UTC)
_OFFSET_SECONDS = [
    0,
    1,
    59,
    60,
    61,
    120,
    1800,
    1801,
    3600,
    3601,
    14400,
    18000,
    21600,
    25200,
    86399,
]
_SCREEN_NAMES = [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "a,b",
    'q"',
    "two\nlines",
    "ｚ",
    "😷",
    *(f"user{n}" for n in range(40)),
]
_FOLLOWER_COUNTS = [None, -1, 0, 5, 100, 105, 400, 480, 500, 600, 601, 2**33]
_COUNTRIES = [None, None, None, None, "US", "US", "us", "", "NA", "BR", "ZA"]
_PLACE_TYPES = [None, None, None, "city", "US"]
_COMMON_TAGS = [
    "Vote",
    "vote",
    "VOTE",
    "Vote2024",
    "a,#b",
    'q"x',
    "back\\slash",
    "null",
    "#hash",
    "ｚ",
    "😷",
]
_RARE_TAGS = [
    "007",
    "NaN",
    "\x0bpad\xa0",
    "\N{ZERO WIDTH NO-BREAK SPACE}bom",
    "É",
    "é",
    "x_",
    *"cdefghijklm",
]
_WORDS = [
    "rain",
    "Rain!",
    "RAIN",
    "100%",
    "@ann",
    "https://l.example/x",
    "x#Vote",
    "(#c)",
    "…",
    "###",
    "Été",
]
_SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\f", "\xa0"]
_TOKEN_SUFFIXES = ["", "", "", "", "!", ",", "…"]
_BROKEN_LINES = [
    "",
    " \t",
    "42",
    "null",
    '"text"',
    "gateway timeout",
    "{}",
    "[]",
    "[1]",
    "[null]",
    "{'text': '#c'}",
]
_RAW_VALUES = {
    "created_at": [
        "",
        "unknown",
        "2024-03-32",
        "2024-03-05",
        "2024-03-05 23:30:00",
        "2024-03-05T01:00:00+02:00",
    ],
    "verified": ["TRUE", "true", "FALSE", "yes", 1],
    "followers_count": ["812", "3.1K", "", 1.5, 2**64],
    "text": [5, True],
    "Verified": [True],
    "quoted": [{"text": "#quoted"}, [1, 2]],
}
_TERMS = [
    ("#Vote", "US"),
    ("#Vote", "US"),
    ("#Vote", None),
    ("", "BR"),
    (None, None),
    ("100%", "NA"),
    ("(#", ""),
    ("_", None),
    ("😷", None),
]


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, ""])
    tags = rng.choices(_COMMON_TAGS, k=rng.randrange(3)) + rng.choices(
        _RARE_TAGS, k=rng.choice([0, 0, 1, 6])
    )
    if rng.random() < 0.03:
        tags += [*_COMMON_TAGS, *(f"list{rng.randrange(150)}" for _ in range(25))]
    tokens = [f"#{tag}{rng.choice(_TOKEN_SUFFIXES)}" for tag in tags] + rng.choices(
        _WORDS, k=rng.randrange(4)
    )
    rng.shuffle(tokens)
    return "".join(token + rng.choice(_SEPARATORS) for token in tokens)


def _generate_post(rng: random.Random, day_offsets: list[int]) -> dict:
    created_at = _START_TIME + timedelta(
        days=rng.choice(day_offsets), seconds=rng.choice(_OFFSET_SECONDS)
    )
    return {
        "post_id": rng.randrange(1500),
        "created_at": None if rng.random() < 0.04 else created_at,
        "screen_name": "bot" if rng.random() < 1 / 3 else rng.choice(_SCREEN_NAMES),
        "text": _text(rng),
        "verified": rng.choice([None, False, True, True]),
        "followers_count": rng.choice(_FOLLOWER_COUNTS),
        "country_code": rng.choice(_COUNTRIES),
        "place_type": rng.choice(_PLACE_TYPES),
    }


def _generate_posts(
    rng: random.Random,
    count: int,
    day_offsets: list[int],
    spam_tags: list[str],
    tag_repeats: int,
) -> list[dict]:
    posts = [_generate_post(rng, day_offsets) for _ in range(count)]
    spam_posts = [
        {**_generate_post(rng, day_offsets), "text": f"#{tag} " * tag_repeats}
        for tag in spam_tags
    ]
    return posts + spam_posts + rng.choices(posts, k=count // 10)


def _generate_raw_line(rng: random.Random, post: dict) -> str:
    fields = {
        **post,
        "created_at": post["created_at"] and post["created_at"].isoformat(),
    }
    if rng.random() < 0.15:
        key = rng.choice(list(_RAW_VALUES))
        fields[key] = rng.choice(_RAW_VALUES[key])
    line = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.1:
        return rng.choice(
            [
                line[: len(line) // 2],
                f"{line} junk",
                f"[{line}, {line}]",
                rng.choice(_BROKEN_LINES),
            ]
        )
    return line


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the dataset's four tables to ``folder`` and return its path."""
    rng = random.Random(seed)
    day_offsets = [0, 1, 2, 6, 7, 8, 12, 13, 14, 28, 29]
    spam_tags = [*_COMMON_TAGS, "dotted."]
    posts = _generate_posts(rng, 700, day_offsets, spam_tags, 1000) + _generate_posts(
        rng, 0, day_offsets, ["almost"], 999
    )
    posts += _generate_posts(rng, 0, day_offsets, ["exactly"], 1000)
    feed = [
        {**message, "delivery": delivery}
        for delivery in (1, 2, 3, 5, 8)
        for message in _generate_posts(
            rng,
            80,
            [2, 28 + delivery, 29 + delivery],
            rng.sample([*spam_tags, "c"], 6),
            500,
        )
    ]
    rng.shuffle(feed)
    raw_lines = [
        _generate_raw_line(rng, post)
        for post in _generate_posts(rng, 500, day_offsets, spam_tags, 1000)
    ] + _BROKEN_LINES
    lines = [
        {"shard": rng.choice([0, 1, 1, 7, 30, 31]), "line": line} for line in raw_lines
    ]
    terms = [
        {"needle": search_text, "country": country} for search_text, country in _TERMS
    ]
    return write_dataset(
        folder, posts=posts, post_feed=feed, post_lines=lines, watch_terms=terms
    )
