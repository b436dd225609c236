"""Generate a small synthetic dataset with many nulls, ties, extreme values, hot keys and malformed lines."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import (
    ABSENT,
    JULY,
    RawJson,
    make_arrow_table,
    comment,
    packed,
    submission,
)
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY

SCHEMAS = {
    "dump_lines": "path string, line_no bigint, line string",
    "archive_files": "path string, arrived_at timestamp, content binary",
    "allow_list": "subreddit string",
    "load_ledger": "path string, total_lines bigint, total_read bigint, is_done boolean",
    "stored_submissions": SUBMISSIONS,
    "stored_comments": COMMENTS,
    "stored_summary": SUMMARY,
    "legacy_comments": """id string, subreddit string, author string, body string, score string,
        created_utc timestamp, edited timestamp, retrieved_on timestamp, link_id string, parent_id string,
        note string""",
}

_EDGE_CASE_IDS = [
    "a",
    "A",
    "a ",
    "",
    "0",
    "00",
    "zzzzzzzzzzzz",
    "zzzzzzzzzzzzz",
    "1ekf",
    "1ekh",
    "é",
    "～",
    "😀",
    "o'k",
]
_EDGE_CASE_IDS += [f"k{number}" for number in range(110)]
_EDGE_CASE_AUTHORS = [
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "",
    "[deleted]",
    "～",
    "😀",
    "e\0",
]
_EDGE_CASE_SUBREDDITS = [
    "Science",
    "science",
    "SCIENCE ",
    "Öl",
    "öl",
    "unlisted",
    "",
    "007",
    "a/b+c %20",
    "_x",
]
_EDGE_CASE_TEXTS = [
    "",
    "[deleted]",
    "[removed]",
    "Mitrelam, mitrelam2 MITRELAM",
    "ЗАЗО-birétil biretil",
    "a\0b",
    "x_y 42 ½",
    "a\nb",
]
_STORED_TIMES = [
    JULY + offset
    for offset in (
        -1,
        0,
        0.5,
        1,
        1800,
        1801,
        3600,
        3601,
        5400,
        86400,
        40 * 86400,
        400 * 86400,
    )
]
_STORED_TIMES += [
    -0.5,
    0,
    0.5,
    631151999,
    631152000,
    4102444799,
    4102444800,
    -8334601228800,
    8210266876799,
]
_DUMP_TIMES = [
    JULY,
    str(JULY + 1),
    JULY + 0.9,
    JULY + 3600,
    JULY + 70_000,
    JULY + 200_000,
    JULY + 12 * 86400,
] * 3
_DUMP_TIMES += [
    True,
    False,
    "soon",
    " 1",
    "+12",
    -1,
    -1.9,
    JULY * 1000,
    2**63 - 1,
    -8334601228800,
    8210266876799,
]
_SCHEMA_VIOLATIONS = [
    {"novel": 1},
    {"novel": None, "score": "7"},
    {"author": None},
    {"edited": ABSENT},
    {"score": RawJson("7.0")},
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tables(seed: int = 1) -> dict[str, list]:
    rng = _Dice(seed)
    paths = ["s/RS_1", "s/RS_2", "USERS_/x", "c/RC_1", "c/rs_2", "c/é 3"]
    lines = [
        (path, line_no, rng.line(path))
        for path in paths
        for line_no in sorted(rng.sample(range(1, 150), 90))
    ]
    lines += [
        ("clean/RC", 1, comment(id="fresh")),
        ("clean/RC", 25, comment(id="fresh")),
        ("clean/RS_", 30, submission()),
    ]
    ledger = [
        ("s/RS_1", 70, 1, False),
        ("c/RC_1", 40, 1, True),
        ("c/rs_2", 999, 1, False),
        ("gone", 1, 1, True),
    ]
    ledger += [
        ("clean/RC", 1, len(comment(id="fresh")), False),
        ("d/RS_begun", 9, 1, False),
        ("d/done", 1, 1, True),
    ]
    scores = ["1", "+2", "-3", " 4", "5.0", "", "2147483648", "-2147483648", "x", None]
    return {
        "dump_lines": lines,
        "archive_files": _archive(rng),
        "allow_list": [
            (name,)
            for name in (
                "SCIENCE",
                "science",
                "ÖL",
                "",
                "007",
                "a/b+c %20",
                "_x",
                "new",
                "silent",
            )
        ],
        "load_ledger": ledger,
        "stored_submissions": [
            rng.stored_submission(post_id)
            for post_id in ["a", *rng.sample(_EDGE_CASE_IDS[1:], 70)]
        ],
        "stored_comments": [
            rng.stored_comment(post_id)
            for post_id in ["a", *rng.sample(_EDGE_CASE_IDS[1:], 100)]
        ],
        "stored_summary": [
            rng.stored_submission(rng.nullable(_EDGE_CASE_IDS)) for _ in range(120)
        ]
        * 2,
        "legacy_comments": [
            rng.stored_comment(post_id)
            | {"score": rng.choice(scores), "note": rng.nullable(["n"])}
            for post_id in _EDGE_CASE_IDS
        ],
    }


def _archive(rng: "_Dice") -> list[tuple]:
    def generate_dump(path: str) -> bytes:
        return "".join(
            rng.line(path) + rng.choice(["\n", "\r\n"]) for _ in range(25)
        ).encode()

    paths = [
        "d/RS_begun",
        "d/done",
        "d/_RS_hidden",
        "d/.dot",
        "_e/RC [1]*.gz",
        "e f/RS_%20+#?",
        "RS_top",
        "d/deep/RS_",
    ]
    files = {path: packed(generate_dump(path)) for path in paths}
    multi_frame_data = generate_dump("d/frames")
    files |= {
        "d/frames": packed(multi_frame_data[:1000])
        + packed(b"")
        + packed(multi_frame_data[1000:-1], window_log=31),
        "d/bytes": packed(
            b"\xef\xbb\xbf"
            + generate_dump("")
            + b'\n\r\n{"a":"\xff"}\na\rb\r\r\n\0\xf0\n\xed\xa0\x80\n'
            + generate_dump("")
            + b"rest\r"
        ),
        "d/no lines": packed(b""),
        "d/cut": packed(generate_dump(""))[:-3],
        "d/trailing": packed(generate_dump("")) + b"x",
        "d/plain": generate_dump(""),
        "d/zero bytes": b"",
    }
    return [(path, JULY + rng.randrange(4), content) for path, content in files.items()]


class _Dice(random.Random):
    def skewed(self, values: list):
        """Return the first value with probability 1/3; otherwise sample uniformly from all values."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def nullable(self, values: list):
        return None if self.random() < 0.1 else self.skewed(values)

    def line(self, path: str) -> str:
        fields = {
            name: self.choice(_DUMP_TIMES)
            for name in ("created_utc", "edited", "retrieved_on")
        }
        fields |= {
            "id": self.skewed(_EDGE_CASE_IDS),
            "author": self.skewed(_EDGE_CASE_AUTHORS),
            "subreddit": self.skewed([*_EDGE_CASE_SUBREDDITS, "New"]),
        }
        fields |= {
            "score": self.skewed([1, 1, 1, 2, -(2**31), 2**31, -(2**63)]),
            "subreddit_id": self.choice(["", "t5_1", "t5_2"]),
        }
        if ("RS_" in path) != (self.random() < 0.03):
            make_record = submission
            fields |= {
                "selftext": self.skewed(_EDGE_CASE_TEXTS),
                "domain": self.choice([ABSENT, None, "", "x.org"]),
            }
            fields |= {
                "stickied": self.choice([ABSENT, None, False, True]),
                "media": self.choice([None, "null", [1.5, {}]]),
            }
        else:
            make_record = comment
            fields |= {
                "body": self.skewed(_EDGE_CASE_TEXTS),
                "parent_id": self.choice([ABSENT, None, "", "t1_a", "42", 42, -7]),
            }
        line = make_record(
            **fields | (self.choice(_SCHEMA_VIOLATIONS) if self.random() < 0.15 else {})
        )
        return self.choice(
            [line] * 30
            + [
                "\0\0" + line,
                f" {line}\r",
                line[:-9],
                line + line,
                line + "\0",
                f"[{line}]",
                "",
            ]
        )

    def _stored(self, post_id: str | None) -> dict:
        timestamps = {
            name: self.nullable(_STORED_TIMES)
            for name in ("created_utc", "edited", "retrieved_on")
        }
        return timestamps | {
            "id": post_id,
            "author": self.nullable(_EDGE_CASE_AUTHORS),
            "subreddit": self.nullable(_EDGE_CASE_SUBREDDITS),
        }

    def stored_submission(self, post_id: str | None) -> dict:
        return self._stored(post_id) | {
            "domain": self.nullable(["x.org", "X.org", "www.x.org", "", "y.org"]),
            "is_self": self.nullable([False, False, True]),
            "num_comments": self.nullable([0, 4, 5, 90, -(2**31)]),
            "score": self.nullable([1, 2, -1, 5000, 9000, -5000, 2**62 + 1, 2**63 - 1]),
            "selftext": self.nullable([*_EDGE_CASE_TEXTS, "é" * 40_000]),
            "subreddit_id": self.nullable([None, "", "t5_9"]),
            "title": self.nullable(_EDGE_CASE_TEXTS),
            "url": self.nullable(["u", "U", "v", ""]),
        }

    def stored_comment(self, post_id: str) -> dict:
        link_id = self.nullable(
            [
                *(f"t3_{submission_id}" for submission_id in _EDGE_CASE_IDS[:20]),
                "",
                "t1_a",
                "T3_a",
            ]
        )
        parent_ids = [
            f"t1_{self.skewed(_EDGE_CASE_IDS)}",
            f"t1_{self.choice(_EDGE_CASE_IDS)}",
            link_id,
            link_id,
            f"t1_{post_id}",
            "",
            "unknown-7",
        ]
        return self._stored(post_id) | {
            "body": self.nullable(_EDGE_CASE_TEXTS),
            "link_id": link_id,
            "parent_id": self.nullable(parent_ids),
            "score": self.nullable([1, 2, -(2**31), 2**31 - 1]),
        }
