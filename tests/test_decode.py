"""Tests for strict validation and value conversion. All corrupt records here are synthetic."""

import json
import random
from collections import Counter
from decimal import Decimal
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.helpers import (
    ABSENT,
    COMMENT_FILE,
    SUBMISSION_FILE,
    RawJson,
    assert_same_rows,
    comment,
    make_df,
    make_lines_df,
    collect_sorted_rows,
    submission,
    read_table_rows,
)
from threadmill import AllowList
from threadmill.functions.record_pattern import build_record_pattern
from threadmill.operators import allow_list
from threadmill.operators.decode import decode, record_text
from threadmill.operators.normalize import valid_records
from threadmill.operators.screen import (
    loadable_records,
    quarantine_rows,
    quarantined_lines,
    screen,
)
from threadmill.plans.conversions import (
    convert_full_records,
    decode_comments,
    decode_submissions,
    extract_unsigned_timestamps,
)
from threadmill.quality.lines import count_fields, misrouted_files
from threadmill.records import FORMATS

MALFORMED = {"": "malformed_json"}


def collect_violations(spark, path: str, lines: list[str], **options) -> list[dict]:
    decoded_df = decode(make_lines_df(spark, {path: lines}), **options)
    return [
        dict(violations)
        for _, violations in collect_sorted_rows(decoded_df, "line_no", "violations")
    ]


def collect_column(df, column) -> list:
    return [row[1] for row in sorted(df.select("line_no", column).collect())]


def test_formats_have_expected_field_counts():
    field_counts = {
        kind: (len(fmt.fields), len(fmt.required)) for kind, fmt in FORMATS.items()
    }
    assert field_counts == {"submission": (46, 16), "comment": (80, 11)}


def test_parses_numbers_of_arbitrary_length(spark):
    long_float = RawJson("1700000000." + "1" * 5_000)
    long_integer = RawJson("9" * 5_000)
    lines = [
        submission(created_utc=long_float),
        submission(media=long_float),
        submission(score=long_integer),
    ]
    assert collect_violations(spark, SUBMISSION_FILE, lines) == [
        {},
        {},
        {"score": "out_of_range"},
    ]


def test_rejects_nesting_that_would_overflow_the_stack(spark):
    lines = [
        submission(media=RawJson('{"a":' * depth + "1" + "}" * depth))
        for depth in (990, 50_000)
    ]
    assert collect_violations(spark, SUBMISSION_FILE, lines) == [{}, MALFORMED]


def test_line_must_be_a_single_strict_json_object(spark):
    line = submission()
    accepted = [
        line,
        "\0\0\0" + line,
        f" \t{line}\r",
        line.replace('"id"', '"\\u0069d"'),
        line.replace('":', '" :  '),
    ]
    accepted += [
        submission(media=RawJson("[" * 900 + "]" * 900)),
        submission(title=RawJson(r'"\ud83d\ude00 \\ud83d"')),
    ]
    rejected = [
        "",
        " ",
        "null",
        "7",
        '"x"',
        f"[{line}]",
        line[:-1],
        line.replace('"', "'"),
        line[:-1] + ",}",
    ]
    rejected += [
        line + suffix
        for suffix in (
            " x",
            "\0",
            line,
            "," + line,
            "]",
            "}",
            ',{"0":0}]}',
            '],"x":[{}',
            "//",
        )
    ]
    rejected += [
        " \0" + line,
        "\ufeff" + line,
        line[:-1] + ',"id":"s1"}',
        line[:-1] + ',"\\u0069d":"s2"}',
    ]
    invalid_json = [
        "NaN",
        "-Infinity",
        "01",
        "+1",
        "1.",
        ".5",
        "[1,]",
        "[1 2]",
        "tru",
        '"a\tb"',
        r'"\x"',
        r'"\u12"',
        "{1:2}",
    ]
    rejected += [
        submission(media=RawJson(text))
        for text in [*invalid_json, r'"\ud800"', r'{"\udc00":1,"a":2}']
    ]
    expected = [{}] * len(accepted) + [MALFORMED] * len(rejected)
    assert collect_violations(spark, SUBMISSION_FILE, accepted + rejected) == expected


def test_reports_every_invalid_field(spark):
    cases = [
        (
            {
                "domain": None,
                "stickied": None,
                "media_embed": None,
                "score": 2**31,
                "thumbnail_width": 2**64 - 1,
            },
            {},
        ),
        (
            {
                "num_comments": -(2**31),
                "gilded": 2**31 - 1,
                "score": -(2**63),
                "edited": RawJson("1e300"),
            },
            {},
        ),
        ({"foo": None}, {"foo": "unknown_field"}),
        ({"id": ABSENT, "ID": "s1"}, {"ID": "unknown_field", "id": "missing_field"}),
        (
            {"media": ABSENT, "retrieved_on": ABSENT},
            {"media": "missing_field", "retrieved_on": "missing_field"},
        ),
    ]
    wrong_type = [
        ("author", None),
        ("id", 5),
        ("score", "7"),
        ("score", 7.0),
        ("score", RawJson("1e2")),
        ("is_self", 1),
    ]
    wrong_type += [
        ("archived", "no"),
        ("edited", None),
        ("edited", []),
        ("thumbnail_width", RawJson(f"{2**63}.0")),
    ]
    out_of_range = [
        ("num_comments", 2**31),
        ("thumbnail_width", -1),
        ("thumbnail_width", 2**64),
        ("score", 2**63),
        ("score", -(10**50)),
    ]
    cases += [({name: value}, {name: "wrong_type"}) for name, value in wrong_type]
    cases += [({name: value}, {name: "out_of_range"}) for name, value in out_of_range]
    lines = [submission(**overrides) for overrides, _ in cases]
    assert collect_violations(spark, SUBMISSION_FILE, lines) == [
        expected for _, expected in cases
    ]


def test_ignore_unknown_fields_still_enforces_other_rules(spark):
    lines = [comment(novel=1), comment(novel=1, score="7")]
    assert collect_violations(
        spark, COMMENT_FILE, lines, ignore_unknown_fields=True
    ) == [{}, {"score": "wrong_type"}]


@pytest.mark.parametrize(
    ("path", "make"), [(SUBMISSION_FILE, submission), (COMMENT_FILE, comment)]
)
def test_fuzzed_line_violations_match_reference_parser(spark, path, make):
    rng = random.Random(7)
    kind = plain_python.infer_record_kind(path)
    values = [
        None,
        True,
        "",
        'a"\\/\n é',
        0,
        -1,
        10**9,
        10**18,
        2**31,
        2**63,
        2**64,
        1.5,
        1e22,
        [],
        {},
        [[1, "]"], {"k": None}],
    ]

    def make_fuzzed_line() -> str:
        line = make(
            **{
                name: rng.choice(values)
                for name in rng.sample(list(FORMATS[kind].fields), rng.randrange(3))
            }
        )
        if rng.random() < 0.1:
            line = f'{line[:-1]},"{rng.choice(list(FORMATS[kind].fields))}":null}}'
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *'"\\,:{}[] \t-+.0e1n\0'])
                + line[pos + rng.randrange(2) :]
            )
        return line

    lines = [make_fuzzed_line() for _ in range(20_000)]
    expected = [plain_python.violations(line, kind) for line in lines]
    assert 2000 < expected.count({}) < 18_000
    assert [
        case
        for case in zip(lines, collect_violations(spark, path, lines), expected)
        if case[1] != case[2]
    ] == []


def test_fuzzed_nested_value_violations_match_reference_parser(spark):
    rng = random.Random(8)
    scalars = [
        "null",
        "true",
        "0",
        "-1.5",
        "2e3",
        '""',
        '"]},"',
        r'"\\"',
        r'"\""',
        r'"\u00e9\/"',
    ]

    def generate_tokens(depth: int) -> list[str]:
        if depth == 0 or rng.random() < 0.3:
            return [rng.choice(scalars)]
        opening, closing = rng.choice(["[]", "{}"])
        keys = [
            [f'"{rng.random()}"', ":"] if opening == "{" else []
            for _ in range(rng.randrange(3))
        ]
        return [
            opening,
            *[
                token
                for key in keys
                for token in (",", *key, *generate_tokens(depth - 1))
            ][1:],
            closing,
        ]

    def make_fuzzed_value() -> RawJson:
        tokens = generate_tokens(depth=5)
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = [
            rng.choice(["", " ", "  ", ", ", *",:[]{}", *scalars[:4]])
        ]
        return RawJson("".join(tokens))

    lines = [
        comment(**{rng.choice(["gildings", "awarders"]): make_fuzzed_value(), "ups": 1})
        for _ in range(20_000)
    ]
    expected = [plain_python.violations(line, "comment") for line in lines]
    assert 2000 < expected.count({}) < 18_000
    actual = collect_violations(spark, COMMENT_FILE, lines)
    assert [case for case in zip(lines, actual, expected) if case[1] != case[2]] == []


@pytest.mark.parametrize("kind", FORMATS)
def test_fast_path_regex_matches_nearly_all_valid_lines(spark, sample_dir, kind):
    valid_df = decode(
        spark.read.parquet(f"{sample_dir}/dump_lines.parquet"), kind
    ).filter("valid")
    assert (
        valid_df.agg(
            F.avg(record_text().rlike(build_record_pattern(FORMATS[kind])).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_long_strings_are_not_truncated(spark):
    body = 'line "one"\n\\é ' * 1_500_000
    lines_df = make_lines_df(
        spark, {COMMENT_FILE: [comment(body=body), " " + comment(body=body)]}
    )
    assert collect_column(valid_records(lines_df), F.length("body")) == [len(body)] * 2


def test_parses_all_timestamp_representations(spark):
    cases = [
        *(
            (text, 1500000000, 1500000000)
            for text in ("1500000000", '"1500000000"', "1500000000.9", "1.5e9")
        ),
        *(
            (text, 0, 0)
            for text in (
                '" 12"',
                r'"12\n"',
                '"1500000000.0"',
                '"abc"',
                '""',
                '"١٢"',
                "true",
                "false",
                "-0.5",
            )
        ),
        ("1500000000.99999999999", 1500000001, 1500000001),
        ('"+12"', 12, 12),
        (f'"{"0" * 50}12"', 12, 12),
        ("-1", -1, 2**64 - 1),
        ('"-1"', -1, 0),
        ("-1.9", -1, 0),
        ("1500000000000", 1500000000000, 1500000000000),
        ("8210266876799", 8210266876799, 8210266876799),
        ("8210266876800", None, 8210266876800),
        ("-8334601228800", -8334601228800, 2**64 - 8334601228800),
        ('"-8334601228801"', None, 0),
        (f'"{2**63}"', 0, 2**63),
        (f'"{2**64}"', 0, 0),
        (f"{2**63 - 1}", None, 2**63 - 1),
        (f"{2**63 + 3000}", None, 2**63 + 2048),
        ("1234567890123456789.0", None, int(1234567890123456789.0)),
        ("1e30", None, 2**64 - 1),
    ]
    lines_df = make_lines_df(
        spark,
        {SUBMISSION_FILE: [submission(edited=RawJson(text)) for text, _, _ in cases]},
    )
    assert collect_column(valid_records(lines_df), F.unix_seconds("edited")) == [
        signed for _, signed, _ in cases
    ]
    assert collect_column(extract_unsigned_timestamps(lines_df), "edited") == [
        Decimal(unsigned) for _, _, unsigned in cases
    ]


def test_normalizes_and_validates_parent_ids(spark):
    parent_ids = ["t1_abc", "42", 42, -7, None, ABSENT, 1.0, 2**63, True, [], {}]
    lines = [comment(parent_id=value) for value in parent_ids]
    normalized_ids = collect_column(
        valid_records(make_lines_df(spark, {COMMENT_FILE: lines})), "parent_id"
    )
    assert normalized_ids == ["t1_abc", "42", "unknown-42", "unknown--7", "", ""]
    assert (
        collect_violations(spark, COMMENT_FILE, lines[6:])
        == [{"parent_id": "wrong_type"}] * 5
    )


def test_column_overflow_quarantines_only_allow_listed_lines(spark):
    lines = [
        comment(score=2**31, edited=2**62),
        comment(score=2**31, subreddit="other"),
        comment(foo=1, subreddit="other"),
    ]
    quarantine_df = quarantine_rows(
        screen(make_lines_df(spark, {COMMENT_FILE: lines}), AllowList(["science"]))
    )
    expected = [
        (1, "edited", "out_of_range"),
        (1, "score", "out_of_range"),
        (3, "foo", "unknown_field"),
    ]
    assert collect_sorted_rows(quarantine_df, "line_no", "field", "reason") == expected


def test_pathological_values_in_converted_fields_reject_only_their_line(spark):
    bad_values = [
        RawJson(r'{"\udc00":1,"a":2}'),
        RawJson("[" * 5000 + "]" * 5000),
        RawJson("9" * 5000),
    ]
    lines = [
        comment(**{name: value})
        for name in ("edited", "parent_id", "body")
        for value in bad_values
    ] + [comment()]
    screened_df = screen(
        make_lines_df(spark, {COMMENT_FILE: lines}), AllowList(["science"])
    )
    rows = collect_sorted_rows(
        screened_df, "line_no", "loadable", "parent_id", "edited"
    )
    assert [loadable for _, loadable, *_ in rows] == [False] * 9 + [True]


def test_invalid_utf8_round_trips_through_quarantine(spark):
    raw_bytes = comment().encode().replace(b"hi", b"\xff\xfe")
    lines_df = make_df(
        spark,
        "path string, line_no bigint, line binary",
        [(COMMENT_FILE, 1, raw_bytes)],
    )
    quarantine_df = quarantine_rows(
        decode(lines_df.withColumn("line", F.col("line").cast("string")))
    )
    assert collect_sorted_rows(quarantine_df, "reason", "line", "raw_bytes") == [
        ("invalid_utf8", None, raw_bytes)
    ]
    assert collect_column(
        quarantined_lines(quarantine_df), F.col("line").cast("binary")
    ) == [raw_bytes]


@pytest.mark.parametrize("longest_inline_list", [1000, 0])
def test_allow_list_uses_case_insensitive_exact_match(
    spark, monkeypatch, as_if_large, longest_inline_list
):
    monkeypatch.setattr(allow_list, "LONGEST_INLINE_LIST", longest_inline_list)
    names = [
        "science",
        "SCIENCE",
        "ÖL",
        "science",
        "askscience",
        "r/science",
        "science ",
    ]
    lines_df = make_lines_df(
        spark, {COMMENT_FILE: [comment(subreddit=name) for name in names]}
    )
    allowed_df = make_df(
        spark, "subreddit string", [("Science",), ("science",), ("öl",)]
    )
    assert (
        collect_column(loadable_records(lines_df, AllowList(allowed_df)), "subreddit")
        == names[:4]
    )
    assert loadable_records(lines_df, AllowList([])).count() == 0


def test_count_fields_distinguishes_large_integers_from_floats(spark):
    line = f'{{"a":{10**60},"b":{10**20}.0,"c":1.0,"d":1e2,"e":{-(2**63) - 1},"":null}}'
    actual = collect_sorted_rows(
        count_fields(make_lines_df(spark, {COMMENT_FILE: [line]})), "field", "json_type"
    )
    assert actual == [
        ("", "null"),
        ("a", "integer"),
        ("b", "float"),
        ("c", "float"),
        ("d", "float"),
        ("e", "integer"),
    ]


def test_handles_extreme_precision_numbers(spark, warehouse):
    numbers = [
        "0.001",
        f"0.{'0' * 37}1",
        f"0.{'0' * 60}1",
        "9" * 38,
        f"1{'0' * 37}",
        "-0.0",
        "0e0",
        "1E-400",
    ]
    values = [
        *numbers,
        f"[{','.join(numbers)}]",
        f'[{{"a":0.00001}},{{"a":{"9" * 38}}},{{"a":[]}},null]',
    ]
    lines = [
        " " + submission(media=RawJson(value), edited=RawJson(time))
        for value, time in zip(values, cycle(numbers))
    ]
    lines = make_lines_df(spark, {SUBMISSION_FILE: lines})
    converted = collect_column(
        convert_full_records(lines, "submission", warehouse), "media"
    )
    assert list(map(json.loads, converted)) == list(map(json.loads, values))
    assert collect_column(extract_unsigned_timestamps(lines), "edited")[:8] == [
        0,
        0,
        0,
        2**64 - 1,
        2**64 - 1,
        0,
        0,
        0,
    ]
    field_counts_df = count_fields(lines).filter("field = 'media'")
    assert collect_sorted_rows(field_counts_df, "json_type", "n_lines") == [
        ("array", 2),
        ("float", 6),
        ("integer", 2),
    ]


def test_conversion_preserves_nested_json_values(spark, warehouse):
    values = [
        {"big": 10**45 + 1, "list": [1.25, None, "é\0"]},
        "1E10",
        "null",
        0,
        False,
        1e300,
    ]
    lines_df = make_lines_df(
        spark, {SUBMISSION_FILE: [submission(media=value) for value in values] + ["{"]}
    )
    assert (
        list(
            map(
                json.loads,
                collect_column(
                    convert_full_records(lines_df, "submission", warehouse), "media"
                ),
            )
        )
        == values
    )
    assert collect_sorted_rows(warehouse.quarantine.read(), "line_no") == [(7,)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("kind", "job"), [("submission", decode_submissions), ("comment", decode_comments)]
)
def test_full_records_match_reference_parser(spark, request, tables, kind, job):
    data_dir = request.getfixturevalue(tables)
    field_types = FORMATS[kind].fields

    def normalize_expected(value, field_type):
        if field_type == "time" and value is not None:
            return plain_python.seconds(value)
        return (
            f"unknown-{value}"
            if field_type == "string_or_int64" and isinstance(value, int)
            else value
        )

    def normalize_actual(value, field_type):
        return (
            json.loads(value)
            if field_type in ("anything", "array") and value is not None
            else value
        )

    lines = [
        line
        for line in read_table_rows(data_dir, "dump_lines")
        if plain_python.infer_record_kind(line["path"]) == kind
    ]
    records = {
        (line["path"], line["line_no"]): plain_python.parse_record(line["line"])
        for line in lines
        if not plain_python.violations(line["line"], kind)
    }
    rows = job(spark, data_dir).collect()
    assert sorted((row.path, row.line_no) for row in rows) == sorted(records)
    for row in rows:
        record = records[row.path, row.line_no]
        assert [
            normalize_actual(row[name], field_types[name]) for name in field_types
        ] == [
            normalize_expected(record.get(name), field_types[name])
            for name in field_types
        ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_misrouted_files(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = read_table_rows(data_dir, "dump_lines")
    valid_counts = Counter(
        (line["path"], kind)
        for line in lines
        for kind in FORMATS
        if not plain_python.violations(line["line"], kind)
    )
    expected = []
    for path, n_lines in Counter(line["path"] for line in lines).items():
        kind, counts = plain_python.infer_record_kind(path), [
            valid_counts[path, candidate] for candidate in FORMATS
        ]
        expected.append(
            (path, kind, n_lines, *counts, max(counts) > valid_counts[path, kind])
        )
    assert_same_rows(misrouted_files(spark, data_dir).collect(), expected)
