"""Small input tables that cover edge cases.

All data is synthetic, including the trading messages and the corrupted text.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsluice.sources.tables import SCHEMAS

START = datetime(2024, 10, 25, 22, tzinfo=UTC)


def write_table(output_dir, table_name, rows):
    """Write rows (dicts, or tuples in column order) to Parquet using the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
    )


def write_edge_case_tables(output_dir, seed=7):
    rng = Random(seed)
    tables = {
        "alias_specs": ALIAS_SPEC_ROWS,
        "spec_changes": ALIAS_SPEC_EDITS,
        "log_lines": _add_duplicates(rng, _generate_log_lines(rng)),
        "log_files": _generate_log_files(rng),
        "file_changes": _generate_file_changes(rng),
        "stored_messages": _add_duplicates(rng, _generate_stored_messages(rng)),
        "reader_events": _add_duplicates(rng, _generate_reader_events(rng)),
        "reader_configs": [
            (n, "reader", START, text) for n, text in enumerate(_generate_configs(rng))
        ],
        "documents": list(enumerate(SAMPLE_TEXTS + SAMPLE_TEXTS[:1])),
    }
    for table_name, rows in tables.items():
        write_table(output_dir, table_name, rows)


def make_spec_row(alias, path_filter, line_regexp, headers=None, **settings):
    headers_format = [
        {"header_name": name, "header_template": t}
        for name, t in (headers or {}).items()
    ]
    return {
        "session_alias": alias,
        "path_filter": path_filter,
        "line_regexp": line_regexp,
        "group_list": [],
        "join_groups": bool(headers),
        "join_delimiter": ",",
        "headers_format": headers_format,
        **settings,
    }


_NANOS_TIMESTAMP_SETTINGS = {
    "timestamp_regexp": r"^\d+-\S+ [\d:.]+",
    "timestamp_format": "yyyy-MM-dd HH:mm:ss.SSSSSSSSS",
}
_DIRECTION_SETTINGS = {"first_regexp": " in ", "second_regexp": "(?i) out "}
_SPECIAL_CHAR_COLUMNS = {
    "b": "${value}$\\",
    "É": "${+1}/${00}",
    "A": 'say "hi"',
    'q"': "",
}
ALIAS_SPEC_ROWS = [
    make_spec_row(
        "gw",
        r"(?i)gw.*\.log",
        r"(\w+)=(\S+)?",
        timestamp_zone="Europe/Paris",
        skip_before=datetime(2024, 10, 26, 10, 0, 0, 1, UTC),
        **_NANOS_TIMESTAMP_SETTINGS,
        **_DIRECTION_SETTINGS,
    ),
    make_spec_row(
        "GW", r"gw.*\.log", r"(\w+)=(\S+)?", group_list=[2, 0, 2], second_regexp=" out "
    ),
    make_spec_row(
        "pairs",
        r".*\.log",
        r"([a-z(]+)=(?<value>\S+)?",
        _SPECIAL_CHAR_COLUMNS,
        join_delimiter="|",
        **_NANOS_TIMESTAMP_SETTINGS,
    ),
    make_spec_row(
        "007", r"app|.*[^g]", ".*", skip_before=START, timestamp_format="yyyy"
    ),
    make_spec_row(
        "a/b=c é%", r"app\.log", ".+", timestamp_regexp=r"^\d*", timestamp_format=""
    ),
    make_spec_row("", r"app\.log", "k=.$"),
    make_spec_row(
        "days",
        r"app.*",
        ".+",
        timestamp_regexp=r"^\S{10}",
        timestamp_format="yyyy-MM-dd",
    ),
    make_spec_row("idle", "pp", ".+"),
]
ALIAS_SPEC_EDITS = [
    {
        "edit_no": 5,
        "removed": False,
        **ALIAS_SPEC_ROWS[0],
        "timestamp_zone": "+01:00",
        "skip_before": None,
    },
    {"edit_no": 1, "removed": True, **ALIAS_SPEC_ROWS[0]},
    {
        "edit_no": 2,
        "removed": False,
        **ALIAS_SPEC_ROWS[1],
        "path_filter": ".*log",
        "group_list": [2, 1],
    },
    {"edit_no": 3, "removed": False, **ALIAS_SPEC_ROWS[2]},
    {"edit_no": 4, "removed": True, **ALIAS_SPEC_ROWS[3]},
    {
        "edit_no": 6,
        "removed": False,
        **ALIAS_SPEC_ROWS[4],
        "line_regexp": "never found",
    },
    {"edit_no": 7, "removed": True, **make_spec_row("unknown", ".*", ".*")},
    {"edit_no": 8, "removed": False, **make_spec_row("new", "other.*", r"\d+")},
]

SAMPLE_TEXTS = [
    "a 1\r\nb 22 c\t3\r\rx\u00a04 é 5\n",
    "",
    None,
    "\n\nend\n7",
    "v\x0b8 ٣ ٣ w\u2028 9",
]

_VALID_TIMESTAMPS = [
    "2024-10-26 12:00:00.000001000",
    "2024-10-26 12:00:00.000000999",
    "2024-10-26 18:30:15.123456789",
    "2024-10-27 02:30:00.000000001",
    "2025-03-30 02:30:00.999999999",
]
_INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00.000000000",
    "2024-10-26 24:00:00.000000000",
    "2024-10-26 12:00:00.123",
    "no time",
]
_LINE_CONTENTS = [
    "k=v",
    'a= b="q" (c=${1} d=\\$0',
    "k=\U0001f600\u2028",
    "FixService 8=FIX.4\x019=5\x0110=123\x018=FIX.4\x0110=456\x01",
    "8=FIX\x85 10=1",
    " ERROR nothing 12 to see",
]
_UNSTRUCTURED_LINES = [
    None,
    "",
    " \t",
    "\tat stack.frame(Line:3) <*>",
    '192.0.2.1 - [06/Oct/2024:02:30:00] "GET /a b" 200 12',
    '192.0.2.1 u1 [31/Feb/2024:02:30:00] "PUT " 007 99999999999999999999',
    '192.0.2.1 u1 [01/OCT/2024:02:30:00] "PUT /" 404 +1',
    '192.0.2.1 u1 [01/Oct/2024:02:30:00] "PUT /" 404 1\n',
]


def _generate_line(rng):
    if rng.random() < 0.25:
        return rng.choice(_UNSTRUCTURED_LINES)
    direction_marker = rng.choice(["in", "out", "OUT", "out in", "aside"])
    return f"{rng.choice(_VALID_TIMESTAMPS * 4 + _INVALID_TIMESTAMPS)} {direction_marker} {rng.choice(_LINE_CONTENTS)}"


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_log_lines(rng):
    line_counts = {"gw.log": 150, "GW.log": 20, "gw_1.log": 20, "gwÉ.log": 9}
    line_counts |= {"app.log": 60, "other.g": 30}
    alias_tags = [spec["session_alias"] for spec in ALIAS_SPEC_ROWS] + [
        None,
        "gw ",
        "Gw",
    ]
    return [
        (
            file_name,
            line_pos,
            rng.choice(alias_tags),
            _generate_line(rng),
            START + timedelta(minutes=minutes),
        )
        for file_name, n_lines in line_counts.items()
        for line_pos in [*range(-1, n_lines), 2**40]
        for minutes in [rng.choice([0, 7.5, 1111, 1590, 4400])]
        if rng.random() < 0.85
    ]


def _generate_file_content(rng, n_lines):
    corrupt_suffixes = [b""] * 20 + [
        b"\xff",
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"\xe2\x82",
        b"\xef\xbf\xbd",
    ]
    lines = [
        (_generate_line(rng) or "").encode() + rng.choice(corrupt_suffixes)
        for _ in range(n_lines)
    ]
    return b"".join(line + rng.choice([b"\n", b"\r", b"\r\n"]) for line in lines)


def _generate_log_files(rng):
    base_content = _generate_file_content(rng, 90)
    bom = b"\xef\xbb\xbf"
    contents = {
        "gw.9.log": base_content,
        "gw.10.log": base_content,
        "GW.10.log": base_content[:2048],
        "gw.010.log": base_content[:2049],
        "gw_20241026-1200.log": base_content[:1500] + b"fork" + base_content[:2000],
        "gw.20240230-1200.log": base_content[:1502],
        "gw.20241025-2359.1.log": base_content[:3],
        f"gw.{'1'.zfill(39)}.log": bom + b"\xff\r\n" + _generate_file_content(rng, 5),
        "gw empty+%20[*].log": b"",
        "gwé copy+%41.log": bom + _generate_file_content(rng, 9) + b"k=rest",
        "app.log": b"\r\r\n\n" + _generate_file_content(rng, 20),
        "app": bom,
        ".hidden.log": bom + _generate_file_content(rng, 12) + b"k=rest",
        "_under.log": b"\n",
        "gw-10:30.log": _generate_file_content(rng, 6),
        "plain.gz": _generate_file_content(rng, 4),
        "other.g": b"\x00\xfe",
    }
    ages = [timedelta(microseconds=n) for n in (0, 1_000_000, 1_000_001, 9_000_000)]
    return [
        (file_name, START - rng.choice(ages), content)
        for file_name, content in contents.items()
    ]


def _generate_file_changes(rng):
    file_names = ["gw.log", "gw.log", "app.log", "other.g", "gw.1.log"]
    pending_lines = [
        _generate_file_content(rng, n).splitlines(keepends=True)
        for n in (60, 15, 20, 5, 10)
    ]
    changes, changed_at = [], START
    while any(pending_lines):
        file_index = rng.choice([i for i, lines in enumerate(pending_lines) if lines])
        kind = rng.choice(
            ["APPEND"] * 25 + ["TRUNCATE", "RENAME", "RENAME", "DELETE", "CREATE"]
        )
        payload = None
        if kind == "APPEND" and rng.random() < 0.9:
            chunk = b"".join(pending_lines[file_index][:4])
            after_cr = chunk.find(b"\r") + 1
            split_at = rng.choice(
                [0, 1, len(chunk), after_cr, rng.randrange(len(chunk))]
            )
            payload, pending_lines[file_index][:4] = chunk[:split_at], chunk[
                split_at:
            ].splitlines(keepends=True)
        if kind == "RENAME":
            file_names[file_index] = rng.choice(["gw.log", "gw.log.1"])
        changed_at += timedelta(
            microseconds=rng.choice([0, 10, 10, -5, 1_000_000, 1_000_001])
        )
        changes.append(
            (
                len(changes) * 3 - 9,
                file_index - 1,
                changed_at,
                kind,
                file_names[file_index],
                payload,
            )
        )
    return rng.sample(changes, len(changes))


def build_fix_message(fields, length_error=0, checksum_error=0):
    body = "".join(f"{field}\x01" for field in fields)
    header_and_body = f"8=FIX.4.4\x019={len(body.encode()) + length_error}\x01{body}"
    return f"{header_and_body}10={(sum(header_and_body.encode()) + checksum_error) % 256:03d}\x01"


def _generate_message_body(rng, alias):
    if alias == "pairs":
        return rng.choice(
            [
                '"a"|"b"\n"1|\n"|"""2"""\n""|" "',
                '"a"\n"1"',
                '"a"|"b"\n"1"',
                '"a"',
                '"a"\n"1"\n',
            ]
            + ['"a"\n1', '"a","b"\n"1","2"', "", None, '"a"\n"' + 'x""' * 5000 + '"']
        )
    order_ref = rng.randrange(60)
    replaced_ref = rng.choice([order_ref + 1] * 5 + [order_ref, 0])
    return rng.choice(
        [
            build_fix_message(
                [
                    f"11=R{order_ref}",
                    f"41=R{replaced_ref}",
                    "58=é=ü",
                    "x=1",
                    "1234567890=1",
                    "07=",
                ]
            ),
            build_fix_message(
                [f"11=R{order_ref % 4}"], rng.randrange(2), rng.randrange(2)
            ),
            rng.choice(
                [
                    build_fix_message([]),
                    build_fix_message(["35=0"])[:-3],
                    "8=FIX",
                    "",
                    None,
                ]
            ),
            f'Amend={{ Ref="R{order_ref}" Replaces="R{replaced_ref}" }}',
            rng.choice(
                [
                    f'Replaces="S{order_ref}"',
                    f'Ref="T{order_ref}" \r\n"\u2028' + "é" * 80,
                ]
            ),
        ]
    )


def _generate_stored_messages(rng):
    message_counts = {
        ("main", "gw"): 330,
        ("main", "pairs"): 30,
        ("main", "GW"): 5,
        ("", "007"): 8,
    }
    message_counts |= {
        ("main", "fix_a"): 40,
        ("main", "far_a"): 40,
        ("b/é", "fix_a"): 20,
    }
    rows = []
    for (book, alias), n_messages in message_counts.items():
        seq_no = rng.choice([-20, 1, 2**40])
        base_ts = START + timedelta(hours=11)
        for i in range(n_messages):
            seq_no += rng.choice([1] * 15 + [2, 50])
            steps_us = (
                [0, 1] if 20 < i < 240 else [0, 1, -3e6, 5e6, 5e6 + 1, 1.8e9, 1.8e9 + 1]
            )
            base_ts += timedelta(microseconds=rng.choice(steps_us))
            message_ts = base_ts + timedelta(days=365 * (i % 125 == 4))
            content = (
                rng.choice(["FIRST", "SECOND"]),
                message_ts,
                rng.choice([0, 5, 999]),
            )
            content += (_generate_message_body(rng, alias),)
            if i > 3 and rng.random() < 0.2:
                content = rng.choice(rows[-3:])[3:7]
            stored_at = base_ts + timedelta(seconds=rng.randrange(-1, 9))
            rows.append(
                (book, alias, seq_no, *content, rng.choice([None, "", "t"]), stored_at)
            )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    return [*rows, ("old", "gw", 1, "FIRST", before_epoch, 7, "", "", START)]


def _generate_reader_events(rng):
    parent_ids = {n: n - 1 for n in range(1, 21)} | {
        0: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        34: 34,
    }
    parent_ids |= {-5: 999} | {
        n: rng.choice([3, 3, 3, 4, 33, -5, n - 1]) for n in range(40, 110)
    }
    event_names = [
        "Log reader for gw,,GW,gw, gw",
        "Log reader for fix_a,007",
        "Log reader for ",
        "gw",
    ]
    bodies = [None, [], [None], ["top", "b", None], ["a"], ["top", "B"], [""]]
    return [
        (
            event_id,
            parent_id,
            rng.choice(["main", "main", ""]),
            rng.choice(event_names),
            (
                "ReaderRun"
                if event_id < 20
                else rng.choice(["Error", "CorruptedSource", "Group"])
            ),
            rng.choice(["PASSED", "FAILED"]),
            rng.choice(bodies),
            START + timedelta(hours=rng.randrange(10, 24)),
        )
        for event_id, parent_id in parent_ids.items()
    ]


def _generate_configs(rng):
    headers = {"b": "${n}${N}${}", "É": "${+02}${-1}", "A": "${99999999999} ${"}
    spec_values = {
        "regexp": ["(a)(?<n>b)", r"[(]\((?:x)(?<=x)(y)", "a", "(open", "*", 5, None],
        "pathFilter": [".*", ".*", ".*", "[a-", True],
        "directionRegexps": [
            {},
            {"SECOND": "x"},
            {"FIRST": None},
            {"first": "("},
            "FIRST",
        ],
        "groups": [[], [0, 2, 2], [-1, 3], ["1"], [1.0], [None], 1],
        "timestampRegexp": ["", "t", None, ["t"]],
        "timestampFormat": ["", "yyyy", 7],
        "timestampZone": ["UTC", {}],
        "skipBefore": ["2024-10-31T10:35:00Z", 0],
        "joinGroups": [True, True, False, "true", 1],
        "groupsJoinDelimiter": ["\t", "é", "", "||", "\U0001f600", 1],
        "headersFormat": [{}, headers, []],
        "RegExp": ["ignored"],
    }
    intervals = [
        "PT0.25S",
        "-PT1M",
        "PT-5S",
        "-PT-0.0019S",
        "P1DT2H3M4S",
        "PT0S",
        "PT",
        "P1Y",
        5,
    ]
    reader_values = {
        "logDirectory": ["logs", "", 1, None],
        "pullingInterval": intervals,
        "syncWithStore": [False, "false", None],
        "useTransport": [True, "true"],
    }

    def sample_settings(candidates):
        return {
            key: rng.choice(candidates[key]) for key in candidates if rng.random() < 0.8
        }

    def generate_config_json():
        alias_names = rng.sample(["a", "A", "é.$[0]", ""], 2)
        aliases = {name: sample_settings(spec_values) for name in alias_names}
        aliases = rng.choice(
            [aliases | {"x": None, "y": []}] * 8 + [{}, {"x": 1}, [], None]
        )
        settings = sample_settings(reader_values) | {"aliases": aliases}
        return json.dumps(settings, indent=rng.choice([None, 1]))

    duplicate_keys_json = (
        '{"aliases": {"a": {"regexp": "("}, "a": {"regexp": "x", "regexp": "y"}}}'
    )
    malformed_configs = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        "{",
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    return [generate_config_json() for _ in range(80)] + [
        duplicate_keys_json,
        " {} \n",
        *malformed_configs,
    ]
