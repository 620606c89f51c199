"""Pure-Python reference implementation of the reader, sharing no code with the library.

Input is processed line by line and byte by byte. Rows are dicts keyed by table column name.
"""

import csv
import io
import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from zoneinfo import ZoneInfo

TIMESTAMP_ERRORS = ("NO_TIMESTAMP", "BAD_TIMESTAMP")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_LINE_TERMINATORS = "\n\r\x85\u2028\u2029"
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def deduplicate(rows, *keys):
    return [group[0] for group in group_by(rows, *keys).values()]


@cache
def java_regex(pattern):
    """Compile a Java regex as a Python regex. Only the syntax used in the tests is translated."""
    replacements = {
        ".": f"[^{_LINE_TERMINATORS}]",
        "$": rf"(?=(?:\r\n|[{_LINE_TERMINATORS}])?\Z)",
        "(?<": "(?P<",
    }
    token_pattern = r"\\.|\[(?:\\.|[^\]])*\]|\(\?<(?=[A-Za-z])|[.$]"
    return re.compile(
        re.sub(token_pattern, lambda m: replacements.get(m[0], m[0]), pattern), re.ASCII
    )


def get_matching_specs(file_name, specs):
    return [
        spec for spec in specs if java_regex(spec["path_filter"]).fullmatch(file_name)
    ]


def parse_timestamp(text, timestamp_format, zone):
    """Return the UTC timestamp and its sub-microsecond nanos, or (None, 0) if parsing fails."""

    def to_named_group(token):
        name, width = token[0][0], len(token[0])
        return (
            f"(?P<{name}>{'|'.join(_MONTHS) if token[0] == 'MMM' else '[0-9]' * width})"
        )

    pattern = re.sub(
        r"([yMdHmsS])\1*", to_named_group, re.escape(timestamp_format.replace("'", ""))
    )
    match = re.fullmatch(pattern, text)
    if not match or "H" not in match.groupdict():
        return None, 0
    month = _MONTHS.index(match["M"]) + 1 if match["M"].isalpha() else match["M"]
    micros, nanos = divmod(int(match.groupdict().get("S", "").ljust(9, "0")), 1000)
    zone = zone or "UTC"
    tz = datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)
    try:
        components = map(int, (match["y"], month, *match.group("d", "H", "m", "s")))
        return datetime(*components, micros, tz).astimezone(UTC), nanos
    except ValueError:
        return None, 0


def extract_timestamp(line, spec):
    pattern = spec["timestamp_regexp"]
    match = None if pattern is None else java_regex(pattern).search(line)
    ts, nanos = None, 0
    if match and spec["timestamp_format"]:
        ts, nanos = parse_timestamp(
            match[0], spec["timestamp_format"], spec["timestamp_zone"]
        )
    return {"raw_ts": match[0] if match else None, "ts": ts, "ts_nanos": nanos}


def render_template_table(line, spec):
    """Return the header names and one row of rendered cells per regex match."""
    headers = sorted(
        (h["header_name"], h["header_template"]) for h in spec["headers_format"]
    )

    def render_template(template, match):
        def resolve_group(ref):
            return match[ref[1] if ref[1][0].isalpha() else int(ref[1])] or ""

        return re.sub(r"\$\{(.*?)\}", resolve_group, template)

    matches = java_regex(spec["line_regexp"]).finditer(line)
    names, templates = zip(*headers)
    return names, [
        [render_template(template, match) for template in templates]
        for match in matches
    ]


def extract_bodies(line, spec):
    pattern = java_regex(spec["line_regexp"])
    if not spec["join_groups"]:
        groups = spec["group_list"] or range(pattern.groups + 1)
        return [
            match[group] or "" for match in pattern.finditer(line) for group in groups
        ]
    header, rows = render_template_table(line, spec)
    buffer = io.StringIO()
    options = {"delimiter": spec["join_delimiter"], "lineterminator": "\n"}
    csv.writer(buffer, quoting=csv.QUOTE_ALL, **options).writerows([header, *rows])
    return [buffer.getvalue()[:-1]] if rows else []


def detect_direction(line, spec):
    patterns = {"FIRST": spec["first_regexp"], "SECOND": spec["second_regexp"]}
    patterns = {name: p for name, p in patterns.items() if p is not None} or {
        "FIRST": ""
    }
    directions = (
        name for name, pattern in patterns.items() if java_regex(pattern).search(line)
    )
    return None if line is None else next(directions, None)


def parse_line(line, spec):
    direction = detect_direction(line, spec)
    bodies = extract_bodies(line, spec) if direction else []
    ts_fields = (
        extract_timestamp(line, spec)
        if bodies
        else {"raw_ts": None, "ts": None, "ts_nanos": 0}
    )
    expects_timestamp = spec["timestamp_regexp"] is not None
    outcome_conditions = {
        "NO_DIRECTION": not direction,
        "NO_MATCH": not bodies,
        "NO_TIMESTAMP": expects_timestamp and ts_fields["raw_ts"] is None,
        "BAD_TIMESTAMP": expects_timestamp
        and spec["timestamp_format"]
        and not ts_fields["ts"],
        "SKIPPED_BEFORE": ts_fields["ts"]
        and spec["skip_before"]
        and ts_fields["ts"] < spec["skip_before"],
        "EMITTED": True,
    }
    outcome = next(name for name, condition in outcome_conditions.items() if condition)
    result = {"outcome": outcome, "direction": direction, "bodies": bodies, **ts_fields}
    return {"session_alias": spec["session_alias"], "spec": spec, **result}


def route_and_parse(lines, specs):
    return [
        row | parse_line(row["line"], spec)
        for (file_name,), rows in group_by(lines, "file_name").items()
        for spec in get_matching_specs(file_name, specs)
        for row in rows
    ]


def get_distinct_lines(dataset):
    return deduplicate(dataset["log_lines"], "file_name", "line_pos")


def parse_dataset_lines(dataset):
    return route_and_parse(get_distinct_lines(dataset), dataset["alias_specs"])


def messages(parsed_lines, outcome="EMITTED"):
    return [
        row | {"item_no": item_no, "body": body}
        for row in parsed_lines
        if row["outcome"] == outcome
        for item_no, body in enumerate(row["bodies"], start=1)
    ]


def filter_timestamp_errors(parsed_lines):
    return [row for row in parsed_lines if row["outcome"] in TIMESTAMP_ERRORS]


def reading_place(row):
    return (
        row["file_name"].lower(),
        row["file_name"],
        row["line_pos"],
        row.get("item_no"),
    )


def arrival_place(row):
    return row["change_id"], row["byte_offset"], row["item_no"]


def add_row_numbers(
    rows, column_name="seq_no", by=("session_alias",), order=reading_place, after=None
):
    return [
        row | {column_name: (after or {}).get(row["session_alias"], 0) + row_number}
        for group in group_by(rows, *by).values()
        for row_number, row in enumerate(sorted(group, key=order), start=1)
    ]


def _get_restart_points(dataset, now):
    past_messages = [
        m
        for m in dataset["stored_messages"]
        if m["book"] == "main" and m["message_ts"] <= now
    ]
    return {
        alias: max(
            (m["message_ts"], m["ts_nanos"], m["seq_no"]) for m in alias_messages
        )
        for (alias,), alias_messages in group_by(past_messages, "session_alias").items()
    }


def filter_after_restart_points(rows, dataset, now):
    """Return the messages after their alias's restart point, and each restart point's seq_no."""
    restart_points = _get_restart_points(dataset, now)

    def is_new(row):
        point = restart_points.get(row["session_alias"])
        return not point or not row["ts"] or (row["ts"], row["ts_nanos"]) > point[:2]

    return list(filter(is_new, rows)), {
        alias: point[2] for alias, point in restart_points.items()
    }


def resumed(rows, dataset, now):
    """Like ``filter_after_restart_points``, but deduplicate timestamp ties by message body.

    Filtering stops for an alias once a message later than its restart point arrives.
    """
    restart_points = _get_restart_points(dataset, now)
    new_rows = []
    last_seq_nos = {alias: point[2] for alias, point in restart_points.items()}
    stored_messages = deduplicate(
        dataset["stored_messages"], "book", "session_alias", "seq_no"
    )
    unmatched_stored = group_by(
        [m | {"body": m["body"] or ""} for m in stored_messages if m["book"] == "main"],
        *("session_alias", "message_ts", "ts_nanos", "body"),
    )
    for row in sorted(rows, key=arrival_place):
        alias, event_time = row["session_alias"], (row["ts"], row["ts_nanos"])
        if (
            row["ts"]
            and alias in restart_points
            and event_time > restart_points[alias][:2]
        ):
            del restart_points[alias]
        if not row["ts"] or alias not in restart_points:
            new_rows.append(row)
        elif duplicates := unmatched_stored[alias, *event_time, row["body"]]:
            duplicates.pop()
        elif event_time == restart_points[alias][:2]:
            new_rows.append(row)
    return new_rows, last_seq_nos


def get_latest_edits(dataset):
    sorted_edits = sorted(dataset["spec_changes"], key=lambda edit: edit["edit_no"])
    return {edit["session_alias"]: edit for edit in sorted_edits}


def decoded(raw):
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def split_files_into_lines(files):
    return [
        {
            "file_name": file["file_name"],
            "line_pos": line_pos,
            "line": decoded(raw),
            "raw": raw,
        }
        for file in files
        for content in [file["file_bytes"].removeprefix(BYTE_ORDER_MARK)]
        for line_pos, raw in enumerate(content.splitlines(), start=1)
    ]


def tail(
    changes,
    max_pause=None,
    allow_truncate=True,
    is_held=lambda file_key, next_change: False,
):
    """Replay a file change journal and return the lines read and a summary of each file.

    A partial line that is only flushed at the end of the journal has no change_id.
    """
    lines, file_summaries = [], []
    for history in group_by(
        sorted(changes, key=lambda c: c["change_id"]), "file_key"
    ).values():
        file = _TailedFile(history[0], allow_truncate)
        for change, next_change in zip(history, [*history[1:], None]):
            file.take(change)
            pause = next_change and next_change["changed_at"] - change["changed_at"]
            is_stale = max_pause is not None and (
                next_change is None or pause > max_pause
            )
            if file.rest and is_stale and not is_held(file.file_key, next_change):
                file.end_line(next_change, stale=True)
        lines += file.lines
        file_summaries.append(vars(file) | {"n_lines": len(file.lines)})
    return lines, file_summaries


class _TailedFile:
    def __init__(self, first_change, allow_truncate):
        self.file_key = first_change["file_key"]
        self.name_history = [first_change["file_name"]]
        self.allow_truncate = allow_truncate
        self.stop_change_id = None
        self.deleted = False
        self.file_epoch = self.size_bytes = self.bytes_refused = self.n_after_rename = 0
        self.lines = []
        self.rest = bytearray()
        self.last_byte = None

    def take(self, change):
        kind = change["change_kind"]
        payload = kind == "APPEND" and change["payload"] or b""
        self.deleted |= kind == "DELETE"
        if kind == "RENAME":
            self.name_history.append(change["file_name"])
        elif self.stop_change_id is not None:
            self.bytes_refused += len(payload)
        elif kind == "TRUNCATE" and self.size_bytes and not self.allow_truncate:
            self.stop_change_id, self.rest = change["change_id"], bytearray()
        elif kind == "TRUNCATE":
            self.file_epoch += 1
            self.size_bytes, self.rest, self.last_byte = 0, bytearray(), None
        else:
            for byte in payload:
                if byte not in b"\r\n":
                    self.rest.append(byte)
                elif (self.last_byte, byte) != tuple(b"\r\n"):
                    self.end_line(change, stale=False)
                self.size_bytes, self.last_byte = self.size_bytes + 1, byte

    def end_line(self, change, stale):
        self.n_after_rename += len(self.name_history) > 1
        self.lines.append(
            {
                "file_key": self.file_key,
                "file_name": self.name_history[0],
                "file_epoch": self.file_epoch,
                "byte_offset": self.size_bytes - len(self.rest),
                "change_id": change and change["change_id"],
                "n_bytes": len(self.rest),
                "stale": stale,
                "line": decoded(self.rest),
            }
        )
        self.rest = bytearray()
