"""Test the reader config validation queries against Python's JSON and regex parsers."""

import json
import re
from decimal import Decimal

from logsluice.queries import configs
from tests.support import model
from tests.support.checks import assert_rows_equal


def refuse(constant):
    raise ValueError(constant)


def documents(dataset):
    for row in dataset["reader_configs"]:
        try:
            document = json.loads(row["config_json"], parse_constant=refuse)
        except (TypeError, ValueError):
            document = None
        yield row["config_id"], document if isinstance(document, dict) else None


def get_setting(document, key, json_type=str, default=None):
    return document[key] if type(document.get(key)) is json_type else default


def get_alias_specs(document):
    aliases = get_setting(document or {}, "aliases", dict, {})
    return [(alias, spec) for alias, spec in aliases.items() if isinstance(spec, dict)]


def get_regex_groups(spec):
    groups = get_setting(spec, "groups", list, [])
    return groups if all(type(group) is int for group in groups) else []


def parse_interval_seconds(document):
    interval = get_setting(document, "pullingInterval", default="PT5S")
    if not re.fullmatch(
        r"-?P(?=.)(\d+D)?(T(?=.)(\d+H)?(\d+M)?(-?[\d.]+S)?)?", interval
    ):
        return None
    unit_seconds = {"D": 86400, "H": 3600, "M": 60, "S": 1}
    total = sum(
        Decimal(n) * unit_seconds[unit]
        for n, unit in re.findall(r"(-?[\d.]+)([DHMS])", interval)
    )
    return -total if interval[0] == "-" else total


def try_compile_pattern(pattern):
    """Compile a Java regex, or return None if it is invalid.

    Unlike Python, Java does not allow underscores in group names.
    """
    try:
        regex = model.java_regex(pattern)
    except re.error:
        return None
    return None if any("_" in name for name in regex.groupindex) else regex


def test_load_reader_configs(spark, dataset):
    def parse_settings(document, spec):
        directions = get_setting(spec, "directionRegexps", dict) or {"FIRST": ".*"}
        seconds = parse_interval_seconds(document)
        return {
            "log_directory": get_setting(document, "logDirectory"),
            "pulling_ms": None if seconds is None else int(seconds * 1000),
            "sync_with_store": get_setting(document, "syncWithStore", bool, True),
            "use_transport": get_setting(document, "useTransport", bool, False),
            "path_filter": get_setting(spec, "pathFilter"),
            "line_regexp": get_setting(spec, "regexp"),
            "first_regexp": get_setting(directions, "FIRST"),
            "second_regexp": get_setting(directions, "SECOND"),
            "group_list": get_regex_groups(spec),
            "timestamp_regexp": get_setting(spec, "timestampRegexp"),
            "timestamp_format": get_setting(spec, "timestampFormat") or None,
            "timestamp_zone": get_setting(spec, "timestampZone"),
            "skip_before": get_setting(spec, "skipBefore"),
            "join_groups": get_setting(spec, "joinGroups", bool, False),
            "join_delimiter": get_setting(spec, "groupsJoinDelimiter", default=","),
            "header_names": sorted(get_setting(spec, "headersFormat", dict, {})),
        }

    expected = [
        {
            "config_id": config_id,
            "session_alias": alias,
            **parse_settings(document, spec),
        }
        for config_id, document in documents(dataset)
        for alias, spec in get_alias_specs(document)
    ]
    assert_rows_equal(configs.load_reader_configs(spark, dataset.path), expected)


def check_document_errors(document):
    if document is None:
        return {"MALFORMED": True}
    seconds = parse_interval_seconds(document)
    return {
        "NO_DIRECTORY": get_setting(document, "logDirectory") is None,
        "NO_ALIASES": not get_alias_specs(document),
        "BAD_INTERVAL": seconds is None or seconds < 0,
    }


def check_spec_errors(spec):
    required_patterns = [get_setting(spec, "regexp"), get_setting(spec, "pathFilter")]
    directions = get_setting(spec, "directionRegexps", dict, {})
    patterns = [
        *required_patterns,
        get_setting(spec, "timestampRegexp"),
        *directions.values(),
    ]
    delimiter = get_setting(spec, "groupsJoinDelimiter", default=",")
    return {
        "MISSING_PATTERN": None in required_patterns,
        "BAD_PATTERN": not all(
            try_compile_pattern(pattern) for pattern in patterns if pattern is not None
        ),
        "BAD_DIRECTION": None in directions.values()
        or directions.keys() - {"FIRST", "SECOND"},
        "BAD_DELIMITER": len(delimiter.encode("utf-16-be")) != 2,
        "NO_HEADERS": spec.get("joinGroups") is True
        and not get_setting(spec, "headersFormat", dict),
        "FORMAT_WITHOUT_REGEXP": get_setting(spec, "timestampFormat")
        and patterns[2] is None,
    }


def test_validate_reader_configs(spark, dataset):
    expected = []
    for config_id, document in documents(dataset):
        checks_by_alias = {
            alias: check_spec_errors(spec) for alias, spec in get_alias_specs(document)
        }
        expected += [
            {"config_id": config_id, "session_alias": alias, "fault": error_code}
            for alias, checks in {
                None: check_document_errors(document),
                **checks_by_alias,
            }.items()
            for error_code, failed in checks.items()
            if failed
        ]
    assert_rows_equal(configs.validate_reader_configs(spark, dataset.path), expected)


def test_check_group_references(spark, dataset):
    def get_group_refs(spec):
        if spec.get("joinGroups") is not True:
            return set(map(str, get_regex_groups(spec)))
        templates = get_setting(spec, "headersFormat", dict, {}).values()
        return {
            key
            for template in templates
            for key in re.findall(r"\$\{(.*?)\}", template)
        }

    def get_ref_error(key, regex):
        if re.fullmatch(r"[+-]?\d+", key) and -(2**31) <= int(key) < 2**31:
            return (
                "NEGATIVE" if int(key) < 0 else int(key) > regex.groups and "TOO_LARGE"
            )
        return key not in regex.groupindex and "UNKNOWN_NAME"

    expected = [
        {"config_id": config_id, "session_alias": alias, "group_ref": key}
        | {"group_count": regex.groups, "fault": get_ref_error(key, regex)}
        for config_id, document in documents(dataset)
        for alias, spec in get_alias_specs(document)
        if get_setting(spec, "regexp") is not None
        and (regex := try_compile_pattern(spec["regexp"]))
        for key in get_group_refs(spec)
        if get_ref_error(key, regex)
    ]
    assert_rows_equal(configs.check_group_references(spark, dataset.path), expected)
