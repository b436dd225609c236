"""Row-by-row reference implementation of dump parsing and archive loading, used to verify the Spark results."""

import json
import re
from dataclasses import dataclass

import zstandard

from tests.helpers import read_table_rows
from threadmill.layouts import TABLE_SPEC_BY_KIND
from threadmill.records import FORMATS, TIME_FIELDS

_INTEGER_RANGES = {
    "int32": range(-(2**31), 2**31),
    "int64": range(-(2**63), 2**63),
    "uint64": range(2**64),
}
_PYTHON_TYPES = {
    "string": (str,),
    "boolean": (bool,),
    "array": (list,),
    "time": (int, float, str, bool),
}


def infer_record_kind(path: str) -> str:
    return "submission" if "RS_" in path else "comment"


def parse_record(line: str) -> dict | None:
    key_counts = []

    def as_dict(pairs):
        key_counts.append(len(pairs))
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.JSONDecoder(
            object_pairs_hook=as_dict, parse_constant=reject_constant
        ).decode(line.lstrip("\0"))
    except ValueError:
        return None
    return value if isinstance(value, dict) and len(value) == key_counts[-1] else None


def _get_violation_reason(value, field_type: str, is_required: bool) -> str | None:
    if field_type == "anything" or (value is None and not is_required):
        return None
    if field_type in _INTEGER_RANGES and type(value) is int:
        return None if value in _INTEGER_RANGES[field_type] else "out_of_range"
    if field_type == "string_or_int64" and (
        type(value) is str or type(value) is int and value in _INTEGER_RANGES["int64"]
    ):
        return None
    return None if type(value) in _PYTHON_TYPES.get(field_type, ()) else "wrong_type"


def violations(line: str | None, kind: str) -> dict[str, str]:
    """Return the violation reason for each invalid field. ``line`` is None if it is not valid UTF-8."""
    if line is None:
        return {"": "invalid_utf8"}
    record = parse_record(line)
    schema = FORMATS[kind].fields
    required = FORMATS[kind].required
    if record is None:
        return {"": "malformed_json"}
    reasons = {name: "missing_field" for name in required if name not in record}
    for name, value in record.items():
        reasons[name] = (
            _get_violation_reason(value, schema[name], name in required)
            if name in schema
            else "unknown_field"
        )
    return {name: reason for name, reason in reasons.items() if reason}


def seconds(value) -> int | None:
    """Convert a time value to epoch seconds, or return None if it is outside the range a table can store."""
    if isinstance(value, str):
        value = (
            int(value)
            if re.fullmatch("[+-]?[0-9]+", value)
            and int(value) in _INTEGER_RANGES["int64"]
            else 0
        )
    epoch_seconds = 0 if isinstance(value, bool) else int(value)
    return epoch_seconds if -8334601228800 <= epoch_seconds <= 8210266876799 else None


def to_stored_row(line: str | None, kind: str) -> dict | None:
    """Convert a line to a table row, or return None if it is invalid or a value is out of range for its column."""
    if violations(line, kind):
        return None
    record = parse_record(line)
    defaults = {"domain": "", "permalink": "", "parent_id": "", "stickied": False}
    row = defaults | {
        name: value for name, value in record.items() if value is not None
    }
    row |= {name: seconds(record[name]) for name in TIME_FIELDS} | {
        "subreddit_id": None
    }
    if isinstance(row["parent_id"], int):
        row["parent_id"] = f"unknown-{row['parent_id']}"
    if (
        any(row[name] is None for name in TIME_FIELDS)
        or kind == "comment"
        and row["score"] not in _INTEGER_RANGES["int32"]
    ):
        return None
    return {name: row[name] for name in TABLE_SPEC_BY_KIND[kind].columns} | {
        "kind": kind
    }


def parse_valid_rows(lines: list[dict]) -> list[dict]:
    parsed = (
        (line, to_stored_row(line["line"], infer_record_kind(line["path"])))
        for line in lines
    )
    return [line | row for line, row in parsed if row]


def get_loadable_rows(data_dir: str, lines: list[dict]) -> list[dict]:
    allowed_subreddits = {
        row["subreddit"].lower() for row in read_table_rows(data_dir, "allow_list")
    }
    return [
        row
        for row in parse_valid_rows(lines)
        if row["subreddit"].lower() in allowed_subreddits
    ]


def rejected_lines(data_dir: str, lines: list[dict]) -> list[dict]:
    allowed_subreddits = {
        row["subreddit"].lower() for row in read_table_rows(data_dir, "allow_list")
    }

    def is_rejected(line: str | None, kind: str) -> bool:
        if violations(line, kind):
            return True
        return parse_record(line)[
            "subreddit"
        ].lower() in allowed_subreddits and not to_stored_row(line, kind)

    return [
        line
        for line in lines
        if is_rejected(line["line"], infer_record_kind(line["path"]))
    ]


def read_stored_posts(data_dir: str) -> list[dict]:
    return [
        row | {"kind": kind}
        for kind in FORMATS
        for row in read_table_rows(data_dir, f"stored_{kind}s")
    ]


def added_rows(data_dir: str, lines: list[dict]) -> list[dict]:
    """Return the rows that loading ``lines`` in order would insert into the stored tables."""
    existing_keys = {(row["kind"], row["id"]) for row in read_stored_posts(data_dir)}
    first_row_by_key = {}
    for row in get_loadable_rows(data_dir, lines):
        first_row_by_key.setdefault((row["kind"], row["id"]), row)
    return [row for key, row in first_row_by_key.items() if key not in existing_keys]


def is_named(author: str | None) -> bool:
    return author not in (None, "", "[deleted]")


def is_dated(row: dict) -> bool:
    return (
        row["created_utc"] is not None and 631152000 <= row["created_utc"] < 4102444800
    )


@dataclass
class DumpFile:
    """A decompressed dump file. ``raw_lines`` is None if the file is corrupt."""

    path: str
    arrived_at: int
    raw_lines: list[bytes] | None

    @property
    def lines(self) -> list[dict]:
        return [
            {
                "path": self.path,
                "line_no": line_no,
                "n_bytes": len(raw),
                "line": _try_decode_utf8(raw),
            }
            for line_no, raw in enumerate(self.raw_lines or [], 1)
        ]


def read_dump_files(data_dir: str) -> list[DumpFile]:
    rows = sorted(
        read_table_rows(data_dir, "archive_files"), key=lambda row: row["path"]
    )
    return [
        DumpFile(row["path"], row["arrived_at"], _decompress_lines(row["content"]))
        for row in rows
        if row["path"].count("/") == 1
    ]


def split_lines(data: bytes) -> list[bytes]:
    *terminated, rest = data.split(b"\n")
    return [line.removesuffix(b"\r") for line in terminated] + ([rest] if rest else [])


def _decompress_lines(content: bytes) -> list[bytes] | None:
    data = b""
    while True:
        decompressor = zstandard.ZstdDecompressor(max_window_size=2**31).decompressobj()
        try:
            data += decompressor.decompress(content)
        except zstandard.ZstdError:
            return None
        if not decompressor.eof:
            return None
        if not (content := decompressor.unused_data):
            return split_lines(data)


def _try_decode_utf8(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None
