"""Tests for column functions using hand-written and generated inputs."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, create_map, lit, struct

from netloft.functions import http, text, times, urls
from netloft.functions.json import to_canonical_json
from netloft.functions.periods import Calendar, Frequency, Span
from tests.models import urls as model
from tests.support import collect_rows, table, utc, evaluate_column_function


def generate_random_strings(tokens: list[str], count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)]


def test_normalize_url_matches_fixed_point_reference(spark):
    suffixes = generate_random_strings(
        ["/", "/", "/..", "/.", "/a", "B", "?", "#", ":", "80", "@", " ", "\n"], 1500
    )
    inputs = [
        f"{scheme}://Host{suffix}"
        for suffix in suffixes
        for scheme in ("http", "FTP", "Https")
    ]
    assert evaluate_column_function(spark, urls.normalize_url, inputs) == [
        model.normalize(url) for url in inputs
    ]


def test_normalize_url_can_fully_normalize_https(spark):
    inputs = ["HTTPS://Shop.test:443/a/../b#top", "http://Shop.test:80"]
    assert evaluate_column_function(
        spark, lambda url: urls.normalize_url(url, ["https"]), inputs
    ) == ["https://shop.test/b", inputs[1]]


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    resolved = evaluate_column_function(
        spark,
        lambda target: urls.resolve_url(lit("http://a/b/c/d;p?q"), target),
        examples,
    )
    assert resolved == list(examples.values())


@pytest.mark.parametrize("base", ["http://a", "http://a/b//c/../d?q#f"])
def test_resolve_url_matches_reference_on_random_targets(spark, base):
    targets = generate_random_strings(
        ["/", "/", "..", ".", "x", "?", "#", ";", " "], 1000
    )
    resolved = evaluate_column_function(
        spark, lambda target: urls.resolve_url(lit(base), target), targets
    )
    assert resolved == [model.resolve(base, target) for target in targets]


def test_normalize_url_does_not_truncate_long_urls(spark):
    long_url = "http://a.test" + "/segment" * 20_000
    assert evaluate_column_function(
        spark, urls.normalize_url, [long_url, f"{long_url}/x/../y"]
    ) == [long_url, f"{long_url}/y"]


def test_folder_labels_are_path_safe_and_reversible(spark):
    names = generate_random_strings(
        [".", "_", "~", "%", "/", "=", "*", "+", " ", "a", "4", "汉", "\n"], 300
    )
    labels = evaluate_column_function(spark, text.folder_label, names)
    assert all(
        label.isascii() and label[0] not in "._" and not set(label) & set("/%=*+ ")
        for label in labels
    )
    assert evaluate_column_function(spark, text.from_folder_label, labels) == names
    shortened_labels = evaluate_column_function(
        spark, text.folder_label, ["x" * 300, "x" * 301]
    )
    assert len(set(shortened_labels)) == 2 and all(
        len(label) < 240 for label in shortened_labels
    )


def test_pad_right_does_not_truncate(spark):
    assert evaluate_column_function(
        spark, lambda value: text.pad_right(value, 3), ["a", "abcd", None]
    ) == ["a  ", "abcd", None]


def test_expand_template_uses_time_zone_and_substitutes_headers(spark):
    def make_expander(zone):
        headers = create_map(lit("s.n"), lit("web"))
        template = "%{s.n}/%{absent}/%Y%m%d %k:%M %z %s 100% %"
        return lambda time: times.expand_template(template, time, zone, headers)

    inputs = [utc("2024-02-29 20:00")]
    assert evaluate_column_function(
        spark, make_expander("Asia/Kolkata"), inputs, "timestamp"
    ) == ["web//20240301 1:30 +0530 1709236800 100% %"]
    assert (
        "16:30 -0330"
        in evaluate_column_function(
            spark, make_expander("America/St_Johns"), inputs, "timestamp"
        )[0]
    )


def test_http_date_round_trip(spark):
    inputs = ["Thu, 01 Feb 2024 09:05:00 GMT"]
    assert (
        evaluate_column_function(
            spark,
            lambda value: times.format_http_date(times.parse_http_date(value)),
            inputs,
        )
        == inputs
    )


@pytest.mark.parametrize(
    ("unit", "size"),
    [("second", 0), ("second", 61), ("minute", 61), ("hour", 25), ("day", 1)],
)
def test_floor_timestamp_rejects_out_of_range_bucket_sizes(spark, unit, size):
    with pytest.raises(ValueError):
        times.floor_timestamp(col("time"), unit, size)


def test_hour_bucket_starts_at_local_midnight_on_dst_transition(spark):
    inputs = [utc("2024-03-31 00:30"), utc("2024-03-31 02:30")]
    starts = evaluate_column_function(
        spark,
        lambda time: times.floor_timestamp(time, "hour", 5, "Europe/Berlin"),
        inputs,
        "timestamp",
    )
    assert starts == [utc("2024-03-30 23:00")] * 2


@pytest.mark.parametrize("frequency", Frequency)
@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_period_bounds_match_between_spark_and_python(spark, frequency, zone):
    calendar = Calendar(date(2024, 1, 31), zone)
    timestamps = [
        utc("2023-10-27") + timedelta(minutes=411 * step) for step in range(700)
    ]
    start = calendar.start_of(col("time"), frequency)
    df = table(spark, "time timestamp", [(timestamp,) for timestamp in timestamps])
    for timestamp, *bounds in collect_rows(
        df.select("time", start, calendar.end_of(start, frequency))
    ):
        assert Span(*bounds) == calendar.period_at(timestamp, frequency)
        assert bounds[0] <= timestamp < bounds[1]


def test_headers_with_same_canonical_name_are_merged(spark):
    raw_headers = {
        "contenttype": ["a"],
        "X-Foo": ["x"],
        "Contnt-Type": ["b", "c"],
        "Locaton": None,
    }
    merged = evaluate_column_function(
        spark, http.canonical_headers, [raw_headers, None], "map<string,array<string>>"
    )
    assert merged == [{"Content-Type": ["a", "b", "c"], "X-Foo": ["x"]}, None]


def test_canonical_json_optionally_keeps_nulls(spark):
    df = table(
        spark,
        "a int, b array<struct<c:binary>>",
        [(None, [None, {"c": None}, {"c": b"\xff"}])],
    )
    json_cols = [
        to_canonical_json(struct("*"), df.schema, keep_nulls)
        for keep_nulls in (False, True)
    ]
    assert collect_rows(df.select(*json_cols)) == [
        ('{"b":[{},{"c":"/w=="}]}', '{"a":null,"b":[null,{"c":null},{"c":"/w=="}]}')
    ]
