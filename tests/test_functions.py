"""Tests for column expressions: tokenization, hashtag and word extraction, field parsing and date bucketing."""

import re
import string
import unicodedata
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions import dates, fields, text
from tests.builders import at
from tests.comparison import collect_rows


def apply(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def assert_maps_to(spark, function, expected):
    assert dict(zip(expected, apply(spark, function, list(expected)))) == expected


def test_hashtags(spark):
    expected = {
        "#a #A #a": ["a", "A", "a"],
        "#a!! #b… #c。 #d$": ["a", "b", "c", "d"],
        "#a_ #a_! #a!_ #_": ["a_", "a_", "a!_", "_"],
        "#a€ #a😷": ["a€", "a😷"],
        "# ### #!": [],
        "##a #a#b #a,#b #a-19": ["#a", "a#b", "a,#b", "a-19"],
        "x#a (#a) 😷#a": [],
        " #a\t#b\n#c\r#d\f#e": ["a", "b", "c", "d", "e"],
        "#a\x0b#b #c\xa0#d": ["a\x0b#b", "c\xa0#d"],
        "#a!\N{LINE SEPARATOR}": ["a!\N{LINE SEPARATOR}"],
        "#a\N{AEGEAN WORD SEPARATOR LINE}": ["a\N{AEGEAN WORD SEPARATOR LINE}"],
        "": [],
        None: None,
    }
    assert_maps_to(spark, text.hashtags, expected)


def test_hashtags_handles_long_punctuation_runs(spark):
    punctuation = "!" * 200_000
    assert apply(
        spark,
        text.hashtags,
        [f"#{punctuation}a{punctuation} #{punctuation} {'#' * 200_000} #end"],
    ) == [[f"{punctuation}a", "end"]]


def strip_token(token):
    while token and token[-1] != "_":
        last_char = token[-1]
        if last_char not in string.punctuation and not (
            unicodedata.category(last_char)[0] == "P" and ord(last_char) <= 0xFFFF
        ):
            break
        token = token[:-1]
    return token


def reference_tokenize(value):
    tokens = [token for token in re.split("[ \t\n\r\f]", value) if token]
    hashtag_tokens = [token for token in tokens if token[0] == "#"]
    raw_hashtags = [token[1:] for token in hashtag_tokens if token != "#"]
    word_tokens = [
        token
        for token in tokens
        if not token.startswith(("#", "@", "http://", "https://"))
    ]
    return [
        tokens,
        hashtag_tokens,
        raw_hashtags,
        [strip_token(tag) for tag in raw_hashtags if strip_token(tag)],
        [tag for tag in raw_hashtags if strip_token(tag) == tag],
        [strip_token(word).lower() for word in word_tokens if strip_token(word)],
    ]


TEXT_FRAGMENTS = [
    *"###   \t\n\r\f\x0b\xa0\x85aBÉİ_!$,…。€@😷",
    "\N{LINE SEPARATOR}",
    "\N{AEGEAN WORD SEPARATOR LINE}",
    "http://",
]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=14).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_text_functions_match_reference_tokenizer(session, texts):
    functions = [
        text.tokens,
        text.hashtag_tokens,
        text.raw_hashtags,
        text.hashtags,
        text.bare_hashtags,
        text.words,
    ]
    actual = apply(
        session,
        lambda value: F.array(*(function(value) for function in functions)),
        texts,
    )
    assert actual == [reference_tokenize(value) for value in texts]


def test_parse_instant(spark):
    expected = {
        "2024-03-04T10:00:00Z": at("2024-03-04 10:00"),
        "2024-03-04 10:00:00": at("2024-03-04 10:00"),
        "2024-03-04T10:00": at("2024-03-04 10:00"),
        "2024-03-04T10:00+0530": at("2024-03-04 04:30"),
        "2024-03-04T10:00:00.250-05:00": at("2024-03-04 15:00:00.250"),
        "2024-03-04T10:00:00+02": at("2024-03-04 08:00"),
        "2024-03-04": at("2024-03-04"),
        **dict.fromkeys(
            [
                "2024-03-32T10:00:00Z",
                "2023-02-29",
                "2024-03-04T25:00:00",
                "2024",
                "10:00:00",
                "now",
            ]
        ),
        **dict.fromkeys(
            ["Mon Mar 04 10:00:00 +0000 2024", " 2024-03-04", "2024-03-04\n", "", None]
        ),
    }
    assert_maps_to(spark, fields.parse_instant, expected)


def test_parse_flag(spark):
    expected = {
        "true": True,
        "TRUE": True,
        "tRuE": True,
        "yes": False,
        "1": False,
        "true\n": False,
        None: None,
    }
    assert_maps_to(spark, fields.parse_flag, expected)


def test_parse_count(spark):
    invalid_cases = dict.fromkeys(["3.1K", "1,200", "1.0", "", str(2**63), None])
    assert_maps_to(
        spark,
        fields.parse_count,
        {"812": 812, "-1": -1, str(2**63 - 1): 2**63 - 1, **invalid_cases},
    )


@pytest.mark.parametrize(
    ("bucket", "instant", "expected"),
    [
        (dates.utc_day, "2024-03-04T00:00:00Z", date(2024, 3, 4)),
        (dates.utc_day, "1969-12-31T23:59:59.5Z", date(1969, 12, 31)),
        (dates.utc_week, "2024-03-10T23:59:59Z", date(2024, 3, 4)),
        (dates.utc_hour, "2024-03-04T10:59:59Z", at("2024-03-04 10:00")),
    ],
)
def test_utc_buckets(spark, bucket, instant, expected):
    assert apply(spark, lambda raw: bucket(fields.parse_instant(raw)), [instant]) == [
        expected
    ]


def test_local_day_respects_daylight_saving_time(spark):
    def start_of_day(raw):
        return dates.local_midnight(
            dates.local_day(fields.parse_instant(raw), "America/New_York"),
            "America/New_York",
        )

    expected = {
        "2024-03-11T03:59:59Z": at("2024-03-10 05:00"),
        "2024-03-11T04:00:00Z": at("2024-03-11 04:00"),
    }
    assert_maps_to(spark, start_of_day, expected)
