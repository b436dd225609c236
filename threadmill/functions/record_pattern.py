"""Build a regular expression that acts as a validation fast path for a record format.

Validating a parsed record field by field costs several times as much as parsing it, and nearly all
lines are valid. A single regex match accepts the common cases. The pattern may miss a valid line,
which then falls back to full validation, but it never matches an invalid one.
"""

from __future__ import annotations

from collections import defaultdict

from threadmill.records import RecordFormat

_MAX_NESTING_DEPTH = 4

_UNESCAPED_CHAR = r'[^"\\\x00-\x1f]'
_SURROGATE_PAIR = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPE = rf'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])\p{{XDigit}}{{4}}|{_SURROGATE_PAIR})'
_STRING = rf'"{_UNESCAPED_CHAR}*(?:"|(?:{_ESCAPE}{_UNESCAPED_CHAR}*)++")'
_DIGITS = r"(?:0|[1-9][0-9]{0,17}+)"
_NUMBER = rf"-?+{_DIGITS}(?:\.[0-9]{{1,30}}+)?+"
_SCALAR = f"null|false|true|{_STRING}|{_NUMBER}"

# Limit the number of digits so that a matched integer cannot overflow its type.
_VALUE_PATTERNS = {
    "string": _STRING,
    "boolean": "false|true",
    "int32": r"-?+(?:0|[1-9][0-9]{0,8}+)",
    "int64": f"-?+{_DIGITS}",
    "uint64": _DIGITS,
    "time": f"{_NUMBER}|false|true|{_STRING}",
    "string_or_int64": f"{_STRING}|-?+{_DIGITS}",
}


def build_record_pattern(record_format: RecordFormat) -> str:
    """Build a regex for a JSON object with all required fields, no unknown or duplicate fields, and valid types."""
    field_types = record_format.fields
    group_names = {name: f"field{index}" for index, name in enumerate(field_types)}

    def key_pattern(name: str, skip: int = 0) -> str:
        # Reject duplicate keys: each field captures an empty group and fails if it was already captured.
        return rf'{name[skip:]}": *(?<{group_names[name]}>(?!\k<{group_names[name]}>))'

    def null_alternative(name: str) -> str:
        return "" if name in record_format.required else "null|"

    def scalar_pattern(name: str) -> str:
        return f"{key_pattern(name, skip=1)}(?:{null_alternative(name)}{_VALUE_PATTERNS[field_types[name]]})"

    # Branch on the first letter, required fields first, to avoid trying every field name in turn.
    by_initial = defaultdict(list)
    for name in sorted(
        record_format.of_type(*_VALUE_PATTERNS),
        key=lambda name: name not in record_format.required,
    ):
        by_initial[name[0]].append(name)
    members = [
        f"{initial}(?:{'|'.join(map(scalar_pattern, names))})"
        for initial, names in by_initial.items()
    ]
    nested_keys = [key_pattern(name) for name in record_format.of_type("anything")]
    nested_keys += [
        rf"{key_pattern(name)}(?={null_alternative(name)}\[)"
        for name in record_format.of_type("array")
    ]
    if nested_keys:
        members.append(
            f"(?:{'|'.join(nested_keys)}){_json_value_pattern(_MAX_NESTING_DEPTH)}"
        )

    object_pattern = _container_pattern(r"\{", '"(?:' + "|".join(members) + ")", r"\}")
    required_backrefs = "".join(
        rf"\k<{group_names[name]}>" for name in record_format.required
    )
    return rf"\A{object_pattern}\z{required_backrefs}"


def _container_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}(?:{item}(?:, *(?![ {closing}])|(?={closing})))*+{closing}"


def _json_value_pattern(depth: int) -> str:
    if depth == 0:
        return f"(?:{_SCALAR})"
    inner_pattern = _json_value_pattern(depth - 1)
    array_pattern = _container_pattern(r"\[", inner_pattern, r"\]")
    object_pattern = _container_pattern(
        r"\{", f'"{_UNESCAPED_CHAR}{{0,200}}+": *{inner_pattern}', r"\}"
    )
    return f"(?:{_SCALAR}|{array_pattern}|{object_pattern})"
