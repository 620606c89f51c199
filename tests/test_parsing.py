"""Test the parser on individual log lines. All log lines are synthetic."""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import decode

from logsluice import AliasSpec
from logsluice.config.aliases import validate_specs
from logsluice.operators.fix import fix_messages
from logsluice.operators.parsing import extract_errors, messages_of, parse, parse_lines
from logsluice.operators.publishing import raw_messages
from logsluice.sources.tables import create_literal_table
from tests.support.checks import collect_rows, collect_sorted_tuples

TIMESTAMP = "2021-03-23 13:21:37.991337479"
ORDER_BODY = 'Order={ Owner={ Name="ada" Key=12 } Size=3 }'
GATEWAY_SPEC = AliasSpec(
    name="gateway",
    path_filter=".*",
    line_regexp=r"sent as ([A-Za-z]+=\{.*\})",
    first_regexp="incoming",
    second_regexp="outgoing",
    groups=[1],
    timestamp_regexp="^202.+?(?= GATE)",
    timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSSSSS",
)


def build_gateway_line(direction_text="incoming"):
    return f"{TIMESTAMP} GATE INFO (Gate.cpp:9) - {direction_text} order sent as {ORDER_BODY}"


def create_lines_df(spark, *lines, alias=GATEWAY_SPEC.name):
    rows = [(alias, "a.log", pos, line) for pos, line in enumerate(lines, start=1)]
    return create_literal_table(
        spark,
        rows,
        "session_alias string, file_name string, line_pos bigint, line string",
    )


def parse_single_line(spark, spec, line):
    [result] = collect_rows(
        parse(create_lines_df(spark, line, alias=spec.name), validate_specs([spec]))
    )
    return result


@pytest.mark.parametrize(
    ("way", "direction"),
    [
        ("incoming", "FIRST"),
        ("outgoing", "SECOND"),
        ("outgoing, not incoming", "FIRST"),
    ],
)
def test_extracts_direction_body_and_nanosecond_timestamp(spark, way, direction):
    result = parse_single_line(spark, GATEWAY_SPEC, build_gateway_line(way))
    assert (result["outcome"], result["direction"]) == ("EMITTED", direction)
    assert (result["bodies"], result["raw_ts"]) == ([ORDER_BODY], TIMESTAMP)
    assert result["ts"] == datetime(2021, 3, 23, 13, 21, 37, 991337, UTC)
    assert result["ts_nanos"] == 479


@pytest.mark.parametrize(
    ("second", "micros", "nanos", "outcome"),
    [
        (38, 0, 0, "SKIPPED_BEFORE"),
        (36, 0, 0, "EMITTED"),
        (37, 991337, 479, "EMITTED"),
        (37, 991337, 480, "SKIPPED_BEFORE"),
    ],
)
def test_skips_lines_before_cutoff(spark, second, micros, nanos, outcome):
    cutoff = datetime(2021, 3, 23, 13, 21, second, micros, UTC)
    spec = replace(GATEWAY_SPEC, skip_before=cutoff, skip_before_nanos=nanos)
    assert parse_single_line(spark, spec, build_gateway_line())["outcome"] == outcome


@pytest.mark.parametrize(
    ("change", "text"),
    [
        (
            {"timestamp_format": "123"},
            f"The timestamp '{TIMESTAMP}' cannot be parsed using the '123'",
        ),
        (
            {"timestamp_regexp": "3012.*"},
            "The pattern '3012.*' cannot extract the timestamp from",
        ),
        ({"name": "another"}, "Unknown alias 'gateway'. No configuration found"),
    ],
)
def test_parse_errors_are_returned_as_rows(spark, change, text):
    specs = (replace(GATEWAY_SPEC, **change),)
    [error] = collect_rows(
        extract_errors(
            parse(create_lines_df(spark, build_gateway_line()), specs), specs
        )
    )
    assert error["error_text"].startswith(text)


def test_line_without_body_is_not_a_timestamp_error(spark):
    assert (
        parse_single_line(spark, GATEWAY_SPEC, "incoming, but nothing else")["outcome"]
        == "NO_MATCH"
    )


def test_empty_matches_and_unmatched_groups_produce_empty_bodies(spark):
    assert parse_single_line(spark, AliasSpec("a", ".*", ".*"), "abc")["bodies"] == [
        "abc",
        "",
    ]
    alternation_spec = AliasSpec("a", ".*", "(x)|(y)")
    assert parse_single_line(spark, alternation_spec, "yx")["bodies"] == [
        "y",
        "",
        "y",
        "x",
        "x",
        "",
    ]


PAIR_PATTERN = r"(\S+),\s+(\d+)"


@pytest.mark.parametrize(
    ("pattern", "headers", "delimiter", "line", "body"),
    [
        (
            PAIR_PATTERN,
            {"W": "all: ${0}"},
            ",",
            "one item, 123 only",
            '"W"\n"all: item, 123"',
        ),
        (
            PAIR_PATTERN,
            {"B": "${2}", "A": "${1}"},
            ",",
            "A, 42; B, 53",
            '"A","B"\n"A","42"\n"B","53"',
        ),
        (
            PAIR_PATTERN,
            {"A": "${1}", "B": "${2}"},
            "\t",
            "A, 42",
            '"A"\t"B"\n"A"\t"42"',
        ),
        (PAIR_PATTERN, {"C": "const"}, ",", "A, 42; B, 53", '"C"\n"const"\n"const"'),
        (r"(?<k>\S+),\s+(?<v>\d+)", {"H": "${v}${k}"}, ",", "A, 42", '"H"\n"42A"'),
        (r"(] )(.*$)", {"H": "${2}"}, ",", '[t] "${3}" ${x}', '"H"\n"""${3}"" ${x}"'),
    ],
)
def test_join_groups_renders_csv_body(spark, pattern, headers, delimiter, line, body):
    csv_options = {"join_groups": True, "join_delimiter": delimiter, "headers": headers}
    spec = AliasSpec("csv", ".*", pattern, **csv_options)
    assert parse_single_line(spark, spec, line)["bodies"] == [body]


@pytest.mark.parametrize(
    ("time_format", "zone", "text", "instant", "nanos"),
    [
        ("yyyy-MM-dd HH:mm", "+03:00", "2024-01-15 03:00", "2024-01-15T00:00", 0),
        ("yyyy-MM-dd HH:mm", "Europe/Paris", "2024-10-27 02:30", "2024-10-27T00:30", 0),
        ("yyyy-MM-dd HH:mm", "Europe/Paris", "2024-03-31 02:30", "2024-03-31T01:30", 0),
        (
            "uuuuMMddHHmmssSSSSSSS",
            None,
            "202401020304051234567",
            "2024-01-02T03:04:05.123456",
            700,
        ),
        (
            "yy.DDD H:m:s.nnnnnnnnn",
            "UTC",
            "24.060 1:2:3.000000001",
            "2024-02-29T01:02:03",
            1,
        ),
        (
            "EEE MMMM d h:mm a z yyyy",
            None,
            "Mon July 1 12:05 AM CET 2024",
            "2024-07-01T00:05",
            0,
        ),
        ("y-M-d'T'H'h'''[.SSS]XXX", "-1", "2024-1-2T3h'+09:00", "2024-01-02T04:00", 0),
        ("yyyy-MM-dd HH:mm:ss,SSS", None, "2024-01-02 03:04:05,12", None, 0),
        ("yyyy-MM-dd HH:mm:ss", None, "2024-01-02 03:04:60", None, 0),
        ("yyyy-MM-dd HH:mm", None, "2023-02-29 03:04", None, 0),
        ("dd MMM yyyy HH", None, "02 JAN 2024 03", None, 0),
        ("yyyy.MM.dd", None, "2024.01.02", None, 0),
        ("yyyy.MM.dd[ HH]", None, "2024.01.02", None, 0),
        ("yyyy.MM.dd hh:mm", None, "2024.01.02 03:04", None, 0),
    ],
)
def test_timestamp_parsing_is_strict(spark, time_format, zone, text, instant, nanos):
    ts_options = {
        "timestamp_regexp": ".+",
        "timestamp_format": time_format,
        "timestamp_zone": zone,
    }
    result = parse_single_line(
        spark, AliasSpec("timed", ".*", ".+", **ts_options), text
    )
    assert result["ts"] == (instant and datetime.fromisoformat(instant + "Z"))
    assert result["ts_nanos"] == nanos
    assert result["outcome"] == ("EMITTED" if instant else "BAD_TIMESTAMP")


@pytest.mark.parametrize(
    ("ending", "texts"),
    [
        ("EEE", ["Wed", "Mon", "wed"]),
        ("[EEEE]", ["Wednesday", "Thursday", ""]),
        ("n", ["5", "123456", "999999999", "1000000000", ""]),
        ("XXX", ["Z", "+18:00", "+18:01", "+99:99", "-03:60", "+0300"]),
        ("x", ["+03", "+0330", "Z", "+19"]),
        ("O", ["GMT", "GMT+8", "GMT-10:30", "GMT+25", "UTC"]),
        ("OOOO", ["GMT", "GMT+08:00", "GMT+8"]),
        (
            "VV",
            [
                "Europe/Paris",
                "UTC",
                "UTC+01:00",
                "+02:00",
                "Z",
                "garbage",
                "Europe/Nowhere",
            ],
        ),
        ("z", ["CEST", "PST", "Asia/Tokyo", "garbage", "XYZ"]),
        ("zzzz", ["Pacific Standard Time", "Pacific Lunch Time"]),
    ],
)
def test_weekday_nanos_offset_and_zone_parsing_matches_jvm(spark, ending, texts):
    java = spark._jvm.java
    time_format = f"yyyy-MM-dd HH:mm:ss {ending}"
    formatter = java.time.format.DateTimeFormatter.ofPattern(
        time_format, java.util.Locale.US
    )

    def parse_nanos_with_jvm(line):
        with suppress(DateTimeException):
            return java.time.LocalDateTime.parse(line, formatter).getNano()

    lines = [f"2024-10-23 00:30:00 {text}" for text in texts]
    ts_options = {
        "timestamp_regexp": ".+",
        "timestamp_format": time_format,
        "timestamp_zone": "+09:00",
    }
    parsed_df = parse(
        create_lines_df(spark, *lines),
        (AliasSpec(GATEWAY_SPEC.name, ".*", ".+", **ts_options),),
    )
    rows = collect_rows(parsed_df.orderBy("line_pos"))
    nanos = [
        row["ts"] and row["ts"].microsecond * 1000 + row["ts_nanos"] for row in rows
    ]
    assert dict(zip(texts, nanos)) == dict(zip(texts, map(parse_nanos_with_jvm, lines)))


def test_supports_large_number_of_aliases(spark):
    specs = validate_specs(
        AliasSpec(f"alias-{n}", ".*", f"word{n % 3}") for n in range(2001)
    )
    lines_df = create_lines_df(spark, "word0 word1 word2").drop("session_alias")
    assert messages_of(parse_lines(lines_df, specs)).count() == 2001


def test_default_fix_pattern_truncates_checksum(spark):
    message = "8=FIXT.1.1\x019=12\x0135=A\x01108=10\x0110=027\x01"
    lines_df = create_lines_df(
        spark, f"6 DEBUG (FixService(A1)) - {message}", f"plain {message}"
    )
    assert collect_sorted_tuples(fix_messages(lines_df), "line_pos", "body") == [
        (n, message[:-3]) for n in (1, 2)
    ]
    assert collect_sorted_tuples(
        fix_messages(lines_df, "FixService"), "line_pos", "body"
    ) == [(1, message[:-3])]


def test_byte_bodies_decode_to_text_bodies(spark):
    specs = (AliasSpec(GATEWAY_SPEC.name, ".*", ".*"),)
    messages_df = messages_of(parse(create_lines_df(spark, "é\U0001f600"), specs))
    decoded_df = raw_messages(messages_df, "bytes").select(
        decode("body_utf8", "UTF-8").alias("body")
    )
    assert collect_sorted_tuples(decoded_df, "body") == collect_sorted_tuples(
        raw_messages(messages_df, "text"), "body"
    )
