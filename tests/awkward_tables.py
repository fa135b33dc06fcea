"""Small input tables generated from edge-case values for each column.

All data, including names, numbers and corrupted payloads, is synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeward.frames import to_struct_type
from lakeward.schemas import PROFILE_TOPIC, RECORD_TOPIC, TABLE_SCHEMAS

SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "customer": "c_custkey bigint, c_name string, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "part": "p_partkey bigint",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double"
    ),
}
FILES_PER_TABLE = 3

HOT_ID = "HOTACCOUNT"
IDS = [
    None,
    "",
    " ",
    "abcdefghij",
    "1234567890",
    "true",
    "{}",
    "AAAAAAAAAA\n",
    "João 😀",
    *[HOT_ID] * 8,
]
IDS += [f"ACCOUNT{i:03d}" for i in range(12)]
TIMES = [
    *[
        f"2025-03-{day:02d}T{time_of_day}"
        for day in (1, 7, 8, 9)
        for time_of_day in ("00:00:00", "23:59:59.999999")
    ]
    * 3,
    *[
        None,
        "",
        "unknown",
        "2025-02-30T10:15:00",
        "2025-03-08T24:00:00",
        "2025-03-08T10:15:60",
    ],
    *[
        "2025-03-08 10:15:00",
        "2025-03-08T10:15:00.5",
        "2025-03-08T10:15:00Z",
        "2025-03-08T10:15:00\n",
    ],
    *[
        "0000-01-01T00:00:00",
        "1500-02-28T01:02:03",
        "2024-02-29T02:30:00.000000",
        "2025-03-09T02:30:00",
    ],
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    1.0,
    9.999999999999998,
    10.0,
    42.5,
    100.0,
    100.5,
    -1.0,
]
CATEGORIES = [*"AAABBCD", None, "", "a", "A ", "Ç😀", "e\u0301"]
STATES = [True, True, False, None]
TEXTS = [
    None,
    "",
    " ",
    "Ann Example",
    " ann example ",
    "ÉCOLE İstanbul",
    "two\nlines",
    "😀😀😀😀😀",
    "x" * 70,
    "a.c%_\\",
]
EMAILS = [
    None,
    "",
    "@",
    "ann@",
    "@ex.example",
    "a@b@c",
    "plain",
    "Ann@ex.example",
    " ann@ex.example",
]
# The local parts of these two addresses share the first eight hex digits of their SHA-256.
EMAILS += ["user90137@ex.example", "user118756@ex.example"]
BRANCHES = [
    None,
    "",
    "007",
    "7",
    "north/2",
    "hub=3",
    "east wing",
    "Zuvão",
    "central",
    "Central",
    "50%",
    "a:b*",
    "_x",
]

MALFORMED_JSON = [
    *[
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"text"',
        "12",
        "ping",
        '{"id":"A"',
        '{"id":"A"} x',
        '{"id":"A"}{"id":"B"}',
    ],
    *[
        "{'id':'A'}",
        '{"value":NaN}',
        '{"id":"A",}',
        '{"id":"a\tb"}',
        '{"id":"A"},{"id":"B"}',
        '{"id":"A"}]}',
    ],
]
JSON_NUMBERS = [
    0,
    7,
    42.5,
    -1,
    100,
    100.5,
    1e-7,
    1e22,
    2**63,
    None,
    "12",
    "NaN",
    True,
    [1],
    {"a": 1},
]
JSON_TEXTS = [12, 1.5, True, ["A"], {"id": "inner"}]
JSON_BOOLEANS = [True, True, False, None, 1, "true", "yes"]

CSV_HEADERS = [
    *["id,timestamp,value,category,is_active"] * 4,
    "\ufeffID,TIMESTAMP,VALUE,CATEGORY,IS_ACTIVE",
    '\ufeff"value","id",ID,,comment',
    "timestamp,id,category,value",
    'id,"timestamp,value',
    "",
    "value",
]
CSV_CELLS = {
    "timestamp": [
        timestamp
        for timestamp in TIMES
        if timestamp is not None and "\n" not in timestamp
    ],
    "value": [
        "1",
        "1",
        "-2",
        "+3",
        "4.5",
        "1e3",
        ".5",
        "5.",
        "",
        '""',
        '"6"',
        '"1,5"',
        "NaN",
        " 1",
        "9" * 20,
        "0x1",
    ],
    "is_active": ["true", "true", "FALSE", '"True"', "", "yes", "1"],
}
CSV_TEXTS = [
    "A",
    "B",
    "",
    '""',
    '"A, ""old"""',
    " A ",
    "Ç😀",
    "a\\",
    '"' + "long, " * 2000 + '"',
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one = self.random.choice

    def time(self) -> datetime:
        day = self.one([1, 9, 14, 15, 21, 22, 24, 25, 29, 30])
        seconds = self.one(
            [0, 0, 1, 1800, 3600, 3600.000001, 7200, 9000.5, 86399.999999]
        )
        return datetime(2025, 3, day, tzinfo=UTC) + timedelta(seconds=seconds)

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 4)
        )
        self.random.shuffle(rows)
        return rows

    def json_record(self) -> dict:
        fields = {
            "id": self.one(IDS + JSON_TEXTS),
            "timestamp": self.one(TIMES + JSON_TEXTS),
            "value": self.one(JSON_NUMBERS),
            "category": self.one(CATEGORIES + JSON_TEXTS),
            "is_active": self.one(JSON_BOOLEANS),
            "meta": {"id": "relay", "tags": [1, {"value": 2}]},
            "ID": "other case",
        }
        return dict(
            self.random.sample(list(fields.items()), self.one([0, 4, 6, 7, 7, 7]))
        )

    def payload(self, topic: str) -> bytes | None:
        if self.random.random() < 0.25:
            return self.one(
                [
                    None,
                    b'{"id":"\xff"}',
                    b"\xe2\x82 \xf0\x9f\x98",
                    *map(str.encode, MALFORMED_JSON),
                ]
            )
        document = self.json_record()
        if topic == PROFILE_TOPIC:
            document = {
                "person_id": self.one([1, -5, 2**63 - 1, 2**63, 1.0, "7", None]),
                "full_name": self.one(TEXTS + JSON_TEXTS),
                "email": self.one(EMAILS + JSON_TEXTS),
            }
        return json.dumps(
            document,
            ensure_ascii=self.one([True, False]),
            indent=self.one([None, None, 1]),
        ).encode()

    def broker_messages(self) -> list:
        offsets = [*range(-3, 130), *range(2**31 - 70, 2**31 + 70), 2**53 + 1]
        positions = [
            (RECORD_TOPIC, partition, offset)
            for partition in (0, 7)
            for offset in self.random.sample(offsets, 220)
        ]
        for topic in (PROFILE_TOPIC, "Profile-Changes", "odd/topic=1", ""):
            positions += [
                (topic, 0, offset) for offset in self.random.sample(offsets, 40)
            ]
        keys = [None if key is None else key.encode() for key in IDS] + [b"\xff"]
        return self.with_copies(
            [
                (
                    self.one(keys),
                    self.payload(position[0]),
                    *position,
                    self.time(),
                    self.one([0, 1]),
                )
                for position in positions
            ]
        )

    def batch_records(self) -> list:
        value_pools = (IDS, TIMES, NUMBERS, CATEGORIES, STATES)
        drifted_rows = [(HOT_ID, "2025-03-08T00:00:00", 95.0, "A", True)] * 100
        return (
            self.with_copies([tuple(map(self.one, value_pools)) for _ in range(500)])
            + drifted_rows
        )

    def csv_line(self, header: str) -> str:
        column_names = header.lower().lstrip("\ufeff").replace('"', "").split(",")
        line = ",".join(
            self.one(CSV_CELLS.get(name, CSV_TEXTS)) for name in column_names
        )
        return self.one(
            [
                *[line] * 12,
                "",
                " ",
                header,
                line + ",surplus",
                "short",
                'A,"never closed, at all',
            ]
        )

    def csv_lines(self) -> list:
        file_specs = [
            (header, line_count) for header in CSV_HEADERS for line_count in (0, 2, 25)
        ]
        files = [
            [header, *[self.csv_line(header) for _ in range(line_count)]]
            for header, line_count in file_specs
        ]
        files += [
            files[2],
            files[2],
            [files[2][0], *reversed(files[2][1:])],
            [*files[2], ""],
        ]
        rows = []
        for file_id, lines in zip(
            self.random.sample(range(-5, 100), len(files)), files, strict=True
        ):
            line_numbers = sorted(self.random.sample(range(-3, 90), len(lines)))
            rows += [
                (file_id, line_number, line)
                for line_number, line in zip(line_numbers, lines, strict=True)
            ]
        self.random.shuffle(rows)
        return rows

    def page(self) -> str | None:
        records = [self.json_record() for _ in range(self.one([0, 1, 3, 20]))]
        columns = {
            name: [record.get(name) for record in records]
            for name in ("id", "timestamp", "value", "meta")
        }
        malformed_pages = [
            [*records, None],
            [*records, 1],
            [records],
            {**columns, "more": [1] * 99},
            {**columns, "more": None},
        ]
        pages = [
            *[records] * 6,
            *[columns] * 6,
            *malformed_pages,
            {},
            {"other": [1, 2]},
            {"error": "busy"},
            {"id": ""},
        ]
        body = json.dumps(self.one(pages))
        return self.one(
            [
                *[body] * 10,
                f" \n{body} ",
                body[:-1],
                body + " x",
                None,
                self.one(MALFORMED_JSON),
            ]
        )

    def api_responses(self) -> list:
        urls = ["https://a.example/v1", "https://b.example/v1?x=1"]
        query_strings = [None, "", *map("page={}".format, range(40))]
        status_codes = [*[200] * 8, 201, 404, 503, None]
        return [
            (
                i,
                *map(self.one, (urls, query_strings, status_codes)),
                self.page(),
                self.time(),
            )
            for i in range(200)
        ]

    def person(self, person_id: int | None) -> tuple:
        contact_index = self.random.randrange(150)
        name = self.one(TEXTS)
        email = self.one([*EMAILS, *[f"chain{contact_index}@ex.example"] * 20])
        phone = self.one(
            [None, "", "+999 0000", *[f"+999 {contact_index + self.one([0, 1])}"] * 9]
        )
        notes = self.one(
            [*TEXTS, f"call {name}".upper(), f"<{email}>{phone}", "word " * 7000]
        )
        return (
            *(
                person_id,
                self.one(IDS[:-4]),
                name,
                email,
                self.one([None, "", "000-0000-000000", "0000"]),
                phone,
            ),
            *(
                self.one(TEXTS),
                self.one([None, "", "1", "12345", "12399", "😀2345"]),
                self.one(BRANCHES),
            ),
            self.one(
                [
                    None,
                    date(1900, 1, 1),
                    date(1969, 12, 31),
                    date(1970, 1, 1),
                    date(1979, 6, 1),
                ]
            ),
            self.one(
                [
                    None,
                    *map(
                        Decimal,
                        ("0.00", "0.01", "-5.50", "1000000.00", "9999999999.99"),
                    ),
                ]
            ),
            *(self.one(STATES), notes, self.one([None, self.time(), self.time()])),
        )

    def people(self) -> list:
        return [
            self.person(person_id)
            for person_id in (-(2**63), *range(-5, 200), 10**15, 2**63 - 1)
        ]

    def people_updates(self) -> list:
        person_ids = [None, None, *[7] * 8, *range(190, 210)]
        rows = [
            (i, self.one([-1, 3, 4, 9]), *self.person(self.one(person_ids)))
            for i in range(150)
        ]
        return [
            *self.with_copies(rows),
            (150, 5, *self.person(3)),
            (151, 5, *self.person(999)),
        ]

    def erasure_requests(self) -> list:
        """Generate erasure requests for nearly all holders of a few accounts, so only some of those accounts close."""
        account_holders = [row[:2] for row in generate_edge_case_rows("people")] + [
            row[2:4] for row in generate_edge_case_rows("people_updates")
        ]
        requester_ids = [
            person_id
            for person_id, account_id in account_holders
            if account_id in ("", "João 😀", "ACCOUNT001", "true")
        ]
        requester_ids += [
            person_id
            for person_id, account_id in account_holders
            if account_id == "ACCOUNT002"
        ][1:]
        return self.with_copies(
            [
                (i, person_id, self.time())
                for i, person_id in enumerate([*requester_ids, 1, None, 10**6])
            ]
        )

    def run_metrics(self) -> list:
        metrics = [
            *(
                "success",
                "success",
                "Success",
                "store_delta_duration",
                "store_delta_duration",
                "row_count",
            ),
            *("consumer_lag", "free_disk_gb", "retry_count", "inverted", "%s"),
        ]
        job_names = ["hot", "hot", "hot", "Hot", ""]
        run_ids = [*[1] * 40, *range(120)]
        return self.with_copies(
            [
                (
                    self.one(run_ids),
                    self.one(job_names),
                    self.one(metrics),
                    self.one(NUMBERS),
                    self.time(),
                )
                for _ in range(900)
            ]
        )

    def lineage_log(self) -> list:
        chain = ["raw/people", *map("chain/{}".format, range(21))]
        cycle = ["chain/3", "ring/é", "ring/😀", "ring/\uffff", "ring/Z", "chain/3"]
        edges = [edge for path in (chain, cycle) for edge in zip(path, path[1:])]
        edges += [("chain/2", "chain/9"), ("chain/15", "chain/12"), ("", "chain/5")]
        edges += [
            ("loop/a", "loop/b"),
            ("loop/b", "loop/a"),
            ("self", "self"),
            ("chain/1", None),
            (None, "chain/1"),
        ]
        edges += [("chain/1", f"leaf/{i}") for i in range(9)]
        column_lists = [
            ["ssn", "email"],
            ["email", "ssn"],
            ["ssn", None, "email"],
            ["ssn", "ssn", "SSN", "é"],
            ["salary"],
            [],
        ]
        operations = ["store", "store", "upsert", "publish", "Store", "protect"]
        row_counts = [0, 99, 100, 100, 101, 9899, 10_000, 2**62]
        rows = []
        for i, (source, target) in enumerate(edges * 7):
            metadata = self.one(
                [*[{"source": source, "target": target}] * 8, {"target": target}, {}]
            )
            run_id = self.one([None, 1, 1, 1, 2, 3, i])
            rows.append(
                (
                    i,
                    run_id,
                    self.time(),
                    self.one(operations),
                    self.one(column_lists),
                    self.one(row_counts),
                    metadata,
                )
            )
        return self.with_copies(rows)

    def metric_thresholds(self) -> list:
        return [
            *[
                ("success", 1.0, 1.0),
                ("store_delta_duration", None, 42.5),
                ("consumer_lag", math.nan, 10.0),
            ],
            *[
                ("free_disk_gb", 10.0, math.nan),
                ("retry_count", None, None),
                ("inverted", 50.0, 5.0),
            ],
            *[("%s", -math.inf, 0.0), ("success_percent", 30.0, 90.0)],
        ]

    def role_grants(self) -> list:
        grants = [
            ("hr", "ssn"),
            ("hr", "salary"),
            ("HR", "email"),
            ("a/b *", "salary"),
            ("", "notes"),
        ]
        return self.with_copies([*grants, ("audit", "SSN")])

    def quality_rules(self) -> list:
        rules = [
            (rule_type, column, *[None] * 4)
            for rule_type in ("not_null", "unique")
            for column in ("email", "salary")
        ]
        rules += [
            ("not_null", column, None, None, None, None)
            for column in (None, "EMAIL", "fax", "updated_at")
        ]
        rules += [
            ("between", column, lower_bound, 1e6, None, None)
            for column in ("salary", "branch")
            for lower_bound in (0.01, math.nan)
        ]
        rules += [
            ("length", column, 1.0, 5.5, None, None)
            for column in ("full_name", "salary")
        ]
        rules += [
            ("in_set", "branch", None, None, allowed_values, None)
            for allowed_values in (None, [], [None], ["7", None, ""])
        ]
        rules += [
            ("matches", "email", None, None, None, regex)
            for regex in (None, "", "(", "^[a-z]+@", "@.*@")
        ]
        rules += [
            ("increasing", "salary", None, None, None, None),
            ("between", "person_id", None, None, None, None),
        ]
        return [
            (i - 3, self.one("ab"), *rule, self.one([None, 0, 30, 100]))
            for i, rule in enumerate(rules)
        ]

    def events(self) -> list:
        return [
            (
                i // 2,
                datetime(2024, 1, 1),
                i,
                self.one([None, "view"]),
                self.one(NUMBERS),
            )
            for i in range(30)
        ]

    def customer(self) -> list:
        return [
            (
                i,
                self.one(TEXTS),
                self.one([None, 0.0, 1e4]),
                self.one([None, "😀" * 10]),
            )
            for i in range(30)
        ]

    def orders(self) -> list:
        return [(i, self.one([None, 1, 2, 99])) for i in range(30)]

    def part(self) -> list:
        return [(i,) for i in range(10)]

    def lineitem(self) -> list:
        value_pools = (
            range(40),
            [None, 1, 2],
            [None],
            [None, 1, 2, 3],
            NUMBERS,
            NUMBERS,
            [None, math.nan],
            NUMBERS,
        )
        return self.with_copies([tuple(map(self.one, value_pools)) for _ in range(200)])


def write_table(
    data_dir: Path, table_name: str, rows: list, first_file: int = 0, files: int = 1
) -> None:
    """Write rows to ``<data_dir>/<table_name>.parquet``, distributed round-robin across numbered part files."""
    schema = to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    for file_index in range(files):
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows[file_index::files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            path / f"part-{first_file + file_index}.parquet",
        )


def generate_edge_case_rows(table_name: str, seed: int = 1) -> list:
    return getattr(_RowGenerator(seed), table_name)()


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    for table_name in SCHEMAS:
        write_table(
            data_dir,
            table_name,
            generate_edge_case_rows(table_name, seed),
            files=FILES_PER_TABLE,
        )


def write_empty_tables(data_dir: Path) -> None:
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
