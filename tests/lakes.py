"""Builders for small test data lakes: one with edge-case rows and one with empty tables.

All names, addresses and malformed payloads are synthetic test data.
"""

import base64
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyflow.sources.lake import SCHEMAS

START_TIME = datetime(2022, 3, 4, 21, tzinfo=timezone.utc)
USER_HEADER = "id,firstname,lastname,email,email2,profession"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_LINES = [
    "\N{BYTE ORDER MARK}marked start",
    "",
    " ",
    "\t",
    "Don't  stop: Łódź_2 x-ray -- żółć.",
    "Straße STRASSE strasse once",
    '"quoted, text" "" " \\" back\\slash\\',
    "null \\N NULL 007 #comment ,",
    "word,count real_words count: 12",
    "no\N{NO-BREAK SPACE}break thin\N{THIN SPACE}space form\ffeed vertical\vtab",
    "o\N{COMBINING ACUTE ACCENT}s m² ½ soft\N{SOFT HYPHEN}hyphen 𝐯𝐨𝐫 🙂a-b-c x--y 2-d",
    "line\N{LINE SEPARATOR}separator next\x85line nul\x00char",
    "' '' it's 'tis Ann Ann ann",
    "...",
    "w" * 5000,
    "the cat and the dog and the bird",
]
EDGE_CASE_PATHS = [
    "lake/a/plain.txt",
    "lake/a/b/c/deep + wide żół.txt",
    "lake/a/100%25 [x]{y,z}*.txt",
    "lake/_hidden/.dot",
    "lake/a",
    "lake/k=v/with:colon: 5",
    "other//double/",
    "no-folder",
    "other/" + "long" * 100,
]
EDGE_CASE_IDS = [
    "1",
    "01",
    "+1",
    "2",
    "-3",
    "0",
    "0",
    "",
    " 7",
    "7.0",
    "x",
    "2147483647",
    "2147483648",
    '"2"',
]
EDGE_CASE_FIELDS = [
    *[
        "Ann",
        "ann",
        " Ann ",
        "developer",
        "programista",
        "police officer",
        "",
        '""',
        "NULL",
        "\\N",
    ],
    *['"a, b"', '"say ""hi"""', "back\\", '"back\\"', "Żółw", "#x"],
]
MALFORMED_FIELDS = ['mid"quote', '"closed"early', '"never closed', '"open ""twice', '"']
EDGE_CASE_VALUES = [
    *[
        None,
        "",
        " ",
        "Ann",
        "ann",
        " Ann ",
        "NULL",
        "\\N",
        '""',
        '"',
        "a,b",
        "back\\",
        '\\"',
    ],
    *[
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "#x",
        "Żółß",
        "Z\N{COMBINING DOT ABOVE}",
        "developer",
        "baker",
    ],
]
EDGE_CASE_CITIES = [
    None,
    "",
    "Lodz",
    "lodz",
    "Lodz ",
    "a/b=c%",
    "007",
    "ż" * 300,
    "a\nb",
]
EDGE_CASE_CITIES += ["__HIVE_DEFAULT_PARTITION__"]
EDGE_CASE_EMAILS = [
    None,
    "",
    " ",
    "a@x.test",
    " A@X.test",
    "b@x.test",
    "Ż@y.test",
    "@x",
    "a@b@c",
    "a b@x.test",
]


def encode_payload(payload: str | bytes) -> str:
    """Base64-encode a notification payload."""
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def make_notification_payload(path: str) -> str:
    """Build a valid encoded notification payload for a path."""
    bucket, _, name = path.partition("/")
    return encode_payload(
        json.dumps({"name": name, "extra": {"name": "inner"}, "bucket": bucket})
    )


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    """Build a ``(file_path, byte_offset, body)`` row for each line of the given files."""
    rows = []
    for path, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((path, offset, line))
            offset += len(line.encode()) + 1
    return rows


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files under ``root`` and return its path."""
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def write_lake(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every data lake table as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {c.split()[0]: _ARROW_TYPES[c.split()[1]] for c in ddl.split(", ")}
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_user_lines(rng: random.Random) -> list[tuple]:
    def make_line() -> str:
        fields = [
            rng.choice(EDGE_CASE_IDS),
            *rng.choices(EDGE_CASE_FIELDS, k=rng.choice([5] * 8 + [0, 4, 6])),
        ]
        if rng.random() < 0.15:
            fields[-1] = rng.choice(MALFORMED_FIELDS)
        return ",".join(fields)

    def make_file(header: str = USER_HEADER) -> list[str]:
        return [header, *(make_line() for _ in range(40)), "", "  ", header]

    v1_prefix = "users/version=1/data_time=202203"
    v2_prefix = "users/version=2/data_time=202203"
    rows = make_line_rows(
        {
            f"{v1_prefix}04/a.csv": make_file(),
            f"{v1_prefix}04/late/b.csv": make_file('profession,"id",firstname'),
            f"{v1_prefix}04/blank_header.csv": make_file(""),
            f"{v1_prefix}04/record_as_header.csv": make_file("9,a,b,c,d,e"),
            f"{v1_prefix}04/headless.csv": make_file(),
            f"{v1_prefix}05/header_only.csv": [USER_HEADER],
            f"{v1_prefix}06/clean.csv": [
                USER_HEADER,
                "1,Ann,,,,baker",
                "1,Ann,,,,baker",
                ",,,,,",
            ],
            f"{v1_prefix}08/c.csv": make_file(),
            f"{v1_prefix}081/nine_digits.csv": make_file(),
            "users/version=1/notes.txt": ["Notes", "", "5,Eve,,,,pilot"],
            "users/version=10/data_time=20220304/d.csv": make_file(),
            f"{v2_prefix}09/e.csv": make_file(
                "email,id,firstname,lastname,newsletter,profession"
            ),
            f"{v2_prefix}09/f.csv": make_file("id,id,ID,profession,,lastname"),
        }
    )
    return [row for row in rows if row[:2] != (f"{v1_prefix}04/headless.csv", 0)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = [
        None,
        b"",
        b"\xff bad",
        b"\xed\xa0\x80 half",
        b"up up up up up",
        b"two\nlines",
        b"Zzz",
    ]
    payloads += [line.encode() for line in EDGE_CASE_LINES]
    rows = []
    for message_id in range(400):
        seconds = rng.choice([0, 3600, 7170]) + 15 * rng.randrange(12)
        publish_time = START_TIME + timedelta(
            seconds=seconds, microseconds=rng.choice([-1, 0, 0, 1])
        )
        payload = rng.choice(payloads)
        for lag in rng.sample([-2, 0, 1, 30, 31, 3600, 7200], k=rng.choice([1, 1, 2])):
            rows.append(
                (
                    message_id,
                    publish_time,
                    publish_time + timedelta(seconds=lag),
                    payload,
                )
            )
    return rows + rows[:10]


def _generate_file_events() -> list[tuple]:
    payloads = [
        make_notification_payload(path)
        for path in [*EDGE_CASE_PATHS[1:], *EDGE_CASE_PATHS[1:3], "lake/absent.txt"]
    ]
    payloads += [
        None,
        "",
        "%%%%",
        "YQ",
        encode_payload(b"\xff"),
        encode_payload('{"bucket": "b"'),
        encode_payload("[1]"),
    ]
    payloads += [
        encode_payload('{"bucket": "b", "name": 5}'),
        encode_payload('{"bucket": "b", "name": "n"} x'),
    ]
    rows = [
        (event_id, START_TIME + timedelta(hours=event_id), payload)
        for event_id, payload in enumerate(payloads)
    ]
    return rows + rows[:2]


def write_edge_case_lake(data_dir: Path) -> str:
    """Write a data lake with nulls, duplicates, skew on one file and ID, and text that is hard to serialize."""
    rng = random.Random(7)
    line_numbers = [1, 2, 3, 4095, 4096, 4097, 9000, 2**28, 2**28 + 1, 2**47, 2**62]
    text_rows = [
        (path, n, rng.choice(EDGE_CASE_LINES))
        for path in EDGE_CASE_PATHS[1:]
        for n in line_numbers
    ]
    text_rows += [
        (EDGE_CASE_PATHS[0], 1 + 700 * n, line)
        for n, line in enumerate(EDGE_CASE_LINES * 4)
    ]
    text_rows += [("lake/wordless/only.txt", 1, "...")]
    listed_paths = [
        *EDGE_CASE_PATHS[:-1],
        "lake/wordless/only.txt",
        "lake/no-lines.txt",
    ]
    ids = [None, 0, 0, 0, 1, 2, -3, 2**31, *range(10, 60)]
    return write_lake(
        data_dir,
        text_lines=text_rows,
        text_files=[
            (
                path,
                START_TIME + timedelta(hours=3 + 16 * n),
                [None, "tale", "verse"][n % 3],
            )
            for n, path in enumerate(listed_paths)
        ],
        file_events=_generate_file_events(),
        topic_messages=_generate_messages(rng),
        user_lines=_generate_user_lines(rng),
        city_lines=make_line_rows(
            {
                "cities/a.csv": ["id,city", "", "1", "1,a,b", '2,"open']
                + [
                    f"{rng.choice(EDGE_CASE_IDS)},{rng.choice(EDGE_CASE_FIELDS)}"
                    for _ in range(30)
                ],
                "cities/b.csv": ["city,id", "Lodz,1", "2,2"],
            }
        ),
        users=[
            (
                rng.choice(ids),
                *rng.choices(EDGE_CASE_VALUES, k=2),
                *rng.choices(EDGE_CASE_EMAILS, k=2),
                rng.choice(EDGE_CASE_VALUES),
            )
            for _ in range(120)
        ],
        cities=[
            (rng.choice([*ids, 99]), rng.choice(EDGE_CASE_CITIES)) for _ in range(80)
        ],
        profession_labels=[
            ("developer", "baker"),
            ("baker", "piekarz"),
            ("Ann", "piekarz"),
        ],
    )
