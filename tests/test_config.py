import json
from datetime import UTC, datetime, timedelta

import pytest

from logsluice import AliasSpec, ConfigError, ReaderConfig
from logsluice.config.aliases import validate_specs
from logsluice.config.reader import parse_duration


def load(alias=(), **settings):
    aliases = {"A": {"regexp": "(x)", "pathFilter": r"a.*\.log", **dict(alias)}}
    raw_config = {"logDirectory": "logs", "aliases": aliases, **settings}
    return ReaderConfig.from_json(json.dumps(raw_config))


def test_applies_defaults():
    config = load({"skipBefore": None, "unknownKey": 1})
    assert config == ReaderConfig((AliasSpec("A", r"a.*\.log", "(x)"),), "logs")
    assert config.poll_interval == timedelta(seconds=5)
    assert config.sync_with_store and not config.use_transport


def test_parses_all_alias_settings():
    [spec] = load(
        {
            "directionRegexps": {"SECOND": "out", "FIRST": "in"},
            "groups": [1, 0],
            "timestampRegexp": "202.*$",
            "timestampFormat": "yyyy.MM.dd",
            "timestampZone": "+03:00",
            "skipBefore": "2022-10-31T10:35:00.00000012Z",
            "joinGroups": True,
            "groupsJoinDelimiter": "\t",
            "headersFormat": {"b": "${1}", "C": "const"},
        }
    ).aliases
    assert (spec.first_regexp, spec.second_regexp, spec.groups) == ("in", "out", (1, 0))
    assert (spec.timestamp_regexp, spec.timestamp_format) == ("202.*$", "yyyy.MM.dd")
    assert (spec.timestamp_zone, spec.skip_before_nanos) == ("+03:00", 120)
    assert spec.skip_before == datetime(2022, 10, 31, 10, 35, tzinfo=UTC)
    assert (spec.join_groups, spec.join_delimiter) == (True, "\t")
    assert spec.headers == (("C", "const"), ("b", "${1}"))


def test_parses_all_reader_settings():
    common_settings = {
        "staleTimeout": "PT2M",
        "maxBatchSize": 7,
        "maxPublicationDelay": "PT0.001S",
        "leaveLastFileOpen": True,
        "fixTimestamp": True,
        "allowFileTruncate": True,
        "maxBatchesPerSecond": 3,
        "maxBytesPerPoll": 9,
    }
    config = load(
        common=common_settings,
        pullingInterval="PT0S",
        syncWithStore=False,
        useTransport=True,
    )
    assert config == ReaderConfig(
        config.aliases,
        "logs",
        poll_interval=timedelta(0),
        sync_with_store=False,
        use_transport=True,
        stale_timeout=timedelta(minutes=2),
        leave_last_file_open=True,
        allow_truncate=True,
        fix_timestamps=True,
        max_batch_size=7,
        max_publication_delay=timedelta(milliseconds=1),
        max_batches_per_second=3,
        max_bytes_per_poll=9,
    )


@pytest.mark.parametrize(
    ("text", "seconds"),
    [("P1DT1H1M1.5S", 90061.5), ("-PT1M", -60), ("PT-5S", -5), ("pt0,25s", 0.25)],
)
def test_parses_iso_8601_durations(text, seconds):
    assert parse_duration(text) == timedelta(seconds=seconds)


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"logDirectory": None}, "logDirectory is required"),
        ({"pullingInterval": "PT-1S"}, "must not be negative"),
        ({"pullingInterval": "PT"}, "not an ISO 8601 duration"),
        ({"useTransport": "yes"}, "not true or false"),
        ({"common": {"maxBatchSize": 0}}, "must be positive"),
        ({"common": {"maxBatchesPerSecond": -2}}, "must be positive"),
        ({"alias": {"regexp": None}}, "A: regexp is required"),
        ({"alias": {"directionRegexps": {"FIRST": None}}}, "None is not text"),
        ({"alias": {"directionRegexps": {"first": "x"}}}, "only directions"),
        ({"alias": {"timestampFormat": "yyyy"}}, "needs timestampRegexp"),
        ({"alias": {"skipBefore": "yesterday"}}, "skipBefore"),
    ],
)
def test_rejects_invalid_configs(settings, message):
    with pytest.raises(ConfigError, match=message):
        load(**settings)


@pytest.mark.parametrize("text", ["", "[]", "{"])
def test_rejects_malformed_or_non_object_json(text):
    with pytest.raises(ConfigError):
        ReaderConfig.from_json(text)


TIMESTAMP_SETTINGS = {"timestamp_regexp": ".+", "timestamp_format": "yyyy"}


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"second_regexp": "(?<a_b>x)"}, "not a valid regular expression"),
        ({"groups": [2]}, "has no group '2'"),
        ({"join_delimiter": "||"}, "exactly one character"),
        ({"join_delimiter": "\U0001f600"}, "exactly one character"),
        ({"join_groups": True}, "at least one header"),
        ({"join_groups": True, "headers": [("H", "a"), ("H", "b")]}, "name of its own"),
        ({"join_groups": True, "headers": {"H": "${-1}"}}, "has no group '-1'"),
        ({"join_groups": True, "headers": {"H": "${name}"}}, "has no group 'name'"),
        (TIMESTAMP_SETTINGS | {"timestamp_format": "YYYY"}, "unsupported part: YYYY"),
        (TIMESTAMP_SETTINGS | {"timestamp_format": "yyyy]"}, "unbalanced"),
        (
            TIMESTAMP_SETTINGS | {"timestamp_zone": "Mars/Base"},
            "time zone 'Mars/Base' is unknown",
        ),
    ],
)
def test_rejects_invalid_alias_specs(spark, settings, message):
    with pytest.raises(ConfigError, match=message):
        validate_specs([AliasSpec("A", ".*", "(x)", **settings)])


def test_rejects_missing_or_duplicate_aliases(spark):
    with pytest.raises(ConfigError, match="at least one alias"):
        validate_specs([])
    with pytest.raises(ConfigError, match="defined 2 times"):
        validate_specs([AliasSpec("A", ".*", "x"), AliasSpec("A", ".*", "y")])
