import hashlib
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright import functions as fn
from martwright.functions.keys import LEGACY_NULL_MARKER
from martwright.functions.periods import (
    GRAINS,
    UNITS,
    to_period_number,
    period_index,
    period_start_from_index,
)


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_surrogate_key_distinguishes_null_from_empty_string_unless_legacy(frame):
    df = frame(
        "a string, b string, n bigint", ("a", "ü", -3), ("a", None, 1), ("a", "", 1)
    )
    key_columns = ["a", "b", "n"]
    assert values(df, fn.surrogate_key(key_columns)) == [
        md5("a-ü--3"),
        md5("a-_surrogate_key_null_-1"),
        md5("a--1"),
    ]
    assert (
        values(df, fn.surrogate_key(key_columns, LEGACY_NULL_MARKER))[1:]
        == [md5("a--1")] * 2
    )
    assert values(df, fn.surrogate_key(["b"], "?"))[1] == md5("?")


@pytest.mark.parametrize("function", [fn.surrogate_key, fn.safe_add, fn.safe_subtract])
@pytest.mark.parametrize("argument", ["a", []])
def test_requires_non_empty_column_list(spark, function, argument):
    with pytest.raises(ValueError, match="list"):
        function(argument)


def test_safe_add_and_subtract_treat_null_as_zero(frame):
    df = frame("a int, b int, c int", (7, 2, 1), (None, 2, None), (None, None, None))
    assert values(df, fn.safe_add(["a", "b", "c"])) == [10, 2, 0]
    assert values(df, fn.safe_subtract(["a", "b", "c"])) == [4, -2, 0]


def test_division_by_zero_or_null_is_null(frame):
    df = frame("a int, b int", (7, 2), (0, 5), (1, 0), (1, None), (None, 1))
    assert values(df, fn.safe_divide("a", "b")) == [3.5, 0.0, None, None, None]


def test_cents_to_units_is_exact_across_bigint_range(frame):
    df = frame("cents bigint", (-1,), (2**63 - 1,), (None,))
    assert values(df, fn.cents_to_units("cents")) == [
        Decimal("-0.01"),
        Decimal("92233720368547758.07"),
        None,
    ]


def test_width_bucket_is_half_open_with_underflow_and_overflow_buckets(frame):
    amounts = [-500.0, 19.99, 20.0, 39.99, 40.0, 59.99, 60.0, 70.0, None]
    df = frame("amount double", *zip(amounts))
    assert values(df, fn.width_bucket("amount", 20, 60, 4)) == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        None,
    ]


def test_haversine_distance(frame):
    paris_to_amsterdam = (48.864716, 2.349014, 52.379189, 4.899431)
    invalid_trips = [
        (None, 0.0, 0.0, 0.0),
        (0.0, float("nan"), 0.0, 0.0),
        (0.0, 0.0, float("-inf"), 0.0),
    ]
    trips = [
        paris_to_amsterdam,
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 0.0, -10.0, 180.0),
        *invalid_trips,
    ]
    df = frame("a double, b double, c double, d double", *trips)
    miles = values(df, fn.haversine_distance("a", "b", "c", "d"))
    assert [distance and round(distance) for distance in miles] == [
        267,
        0,
        69,
        12444,
        None,
        None,
        None,
    ]
    assert round(values(df, fn.haversine_distance("a", "b", "c", "d", "km"))[0]) == 430
    assert values(df, fn.haversine_distance("c", "d", "a", "b")) == miles
    with pytest.raises(ValueError, match="unit"):
        fn.haversine_distance("a", "b", "c", "d", "furlong")


SLUGIFY_CASES = {
    None: "",
    "": "",
    "2nd floor, flat B": "_2nd_floor_flat_b",
    "!Fish - & - Chips": "fish__chips",
    "é1\tIİ": "_1ii",
    "\N{KELVIN SIGN}elvin's": "kelvins",
}


def test_slugify_matches_slugify_name_and_is_idempotent(frame):
    df = frame("text string", *zip(SLUGIFY_CASES))
    assert (
        values(df, fn.slugify("text"))
        == list(SLUGIFY_CASES.values())
        == list(map(fn.slugify_name, SLUGIFY_CASES))
    )
    assert values(df, fn.slugify(fn.slugify("text"))) == list(SLUGIFY_CASES.values())


@pytest.mark.parametrize(
    "url, host, path, source",
    [
        (
            "https://shop.example/menu/soup/?src=mail&x=1",
            "shop.example",
            "menu/soup/",
            "mail",
        ),
        ("shop.example?src=a#top", "shop.example", "", "a#top"),
        ("shop.example", "shop.example", "shop.example", None),
        ("android-app://app.example/?src=", "app.example", "/app.example/", None),
        ("HTTP://shop.example:80?old_src=1src=2", "HTTP:", "/shop.example:80", "1"),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_extracts_url_host_path_and_parameter(frame, url, host, path, source):
    url_columns = fn.url_host("url"), fn.url_path("url"), fn.url_parameter("url", "src")
    assert tuple(frame("url string", (url,)).select(*url_columns).first()) == (
        host,
        path,
        source,
    )


def test_url_parsing_matches_python_reference(frame):
    rng = random.Random(1)
    tokens = [
        "http://",
        "https://",
        "android-app://",
        "ht",
        "tp://",
        "/",
        "?",
        "&",
        "s=",
        "s",
        "=",
        "ü",
        "\n",
        "a",
    ]
    urls = ["".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(2000)]

    def parse_url(url):
        without_scheme = url.replace("http://", "").replace("https://", "")
        host = re.split(
            "[/?]",
            url.replace("android-app://", "")
            .replace("http://", "")
            .replace("https://", ""),
        )[0]
        path = (
            without_scheme.split("/", 1)[1].split("?")[0]
            if "/" in without_scheme
            else "" if "?" in without_scheme else without_scheme
        )
        return host, path, (url + "s=").split("s=")[1].split("&")[0] or None

    url_columns = fn.url_host("url"), fn.url_path("url"), fn.url_parameter("url", "s")
    assert list(
        map(tuple, frame("url string", *zip(urls)).select(*url_columns).collect())
    ) == list(map(parse_url, urls))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_period_functions_match_python_in_any_session_timezone(frame, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2026, 3, 29, 2, 30, 15, 7),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 2, 29),
    ]
    df = frame("at timestamp_ntz", *zip(timestamps))
    period_starts = df.select(
        *(fn.period_start("at", unit).cast("timestamp_ntz") for unit in UNITS)
    ).collect()
    assert list(map(list, period_starts)) == [
        [period_start_from_index(period_index(ts, unit), unit) for unit in UNITS]
        for ts in timestamps
    ]
    period_numbers = df.select(
        *(fn.period_number("at", grain) for grain in GRAINS)
    ).collect()
    assert list(map(list, period_numbers)) == [
        [to_period_number(ts, grain) for grain in GRAINS] for ts in timestamps
    ]


def test_periods_between_counts_boundaries():
    assert fn.periods_between(date(2024, 1, 31), date(2024, 2, 1), "month") == 1
    assert fn.periods_between(date(2024, 1, 1), date(2024, 1, 7), "week") == 0
    assert fn.periods_between(date(2024, 1, 2), datetime(2024, 1, 1, 12), "hour") == -12
