"""Builders for test snapshots. All data is synthetic, and malformed rows are intentional."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import model
from tests.support.model import DAY_MS, SESSION_GAP_MS, MINUTE_MS

RUN_DATE = date(2021, 4, 14)
PREVIOUS_NOON_MS = model.start_of_day_ms(RUN_DATE) - DAY_MS // 2
"""Noon UTC on the day before ``RUN_DATE``, in epoch milliseconds."""

_LOG_FIELDS = [
    ("device_id", pa.string()),
    ("timestamp", pa.int64()),
    ("event", pa.string()),
    ("product", pa.string()),
]
SCHEMAS = {
    "raw_logs": [
        *_LOG_FIELDS,
        ("arrival_date", pa.date32()),
        ("file_path", pa.string()),
    ],
    "session_logs": [*_LOG_FIELDS, ("session_id", pa.string())],
    "csv_lines": [
        ("file_path", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "storage_listing": [
        ("path", pa.string()),
        ("is_dir", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_ms", pa.int64()),
    ],
    "run_schedule": [
        ("run_id", pa.int64()),
        ("run_date", pa.date32()),
        ("started_ms", pa.int64()),
    ],
    "job_profiles": [
        ("profile", pa.string()),
        ("gap_minutes", pa.int32()),
        ("lookback_days", pa.int32()),
        ("user_events", pa.list_(pa.string())),
    ],
}

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "007",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    "x#y",
    "two\nlines",
    "dos\r\nend",
    "\r",
    "café",
    "cafe\u0301",
    "\ufeffmark",
    "\uff5e",
    "\U0001f4f1",
    "long" * 400,
]
_EVENT_GAPS_MS = [
    0,
    0,
    1,
    700,
    20_000,
    MINUTE_MS,
    MINUTE_MS + 1,
    2 * MINUTE_MS,
    SESSION_GAP_MS - 1,
    SESSION_GAP_MS,
    SESSION_GAP_MS + 1,
    2 * SESSION_GAP_MS,
    61 * MINUTE_MS,
]
_EVENTS = ["a", "a", "b", "b", "c", "c", "d", "e", "A", " a", ""]


def write_snapshot(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every snapshot table as Parquet. Tables that are not provided are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table(snapshot: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{snapshot}/{name}.parquet").to_pylist()
    ]


def write_landing_csv(
    root: Path, arrival_date: date, file_name: str, rows: list[tuple]
) -> Path:
    """Write rows to a CSV file in the arrival date's partition. Values are not quoted or escaped."""
    path = root / f"{arrival_date:year=%Y/month=%m/day=%d}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        "device_id,timestamp,event,product",
        *(",".join(map(str, row)) for row in rows),
    ]
    path.write_text("\n".join(lines) + "\n")
    return path


def generate_random_logs(
    rng: random.Random, keys: list[tuple[str, str]], n_visits: int, days: list[date]
) -> list[tuple]:
    """Generate visits with timestamp ties, duplicates and gaps at the session timeout. Many span midnight."""
    rows = []
    for _ in range(n_visits):
        device, product = rng.choice(keys)
        timestamp = model.start_of_day_ms(rng.choice(days)) + rng.choice(
            [
                -4 * SESSION_GAP_MS,
                -SESSION_GAP_MS,
                -SESSION_GAP_MS - 1,
                -1,
                0,
                DAY_MS // 2,
            ]
        )
        for _ in range(rng.randint(1, 14)):
            rows += [(device, timestamp, rng.choice(_EVENTS), product)] * rng.choice(
                [1, 1, 1, 1, 2, 3]
            )
            timestamp += rng.choice(_EVENT_GAPS_MS)
    return rows


def generate_random_history(rng: random.Random, logs: list[tuple]) -> list[tuple]:
    """Sessionize the logs, then replace some session IDs with imported, out-of-session or missing values."""
    replacement_ids = [
        "n/a",
        "n/a",
        "N/A",
        None,
        "",
        "import-1",
        "import-2",
        "\uff5e",
        "\U0001f4f1",
    ]
    return [
        (*row[:4], rng.choice(replacement_ids) if rng.random() < 0.3 else row[4])
        for row in model.enrich(logs)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the tables for a small snapshot that covers many edge cases."""
    rng = random.Random(seed)
    keys = (
        [("rig", "p")] * 12
        + [(text, "p") for text in EDGE_CASE_STRINGS]
        + [("rig", text) for text in EDGE_CASE_STRINGS]
    )
    days = [RUN_DATE + timedelta(days=offset) for offset in range(-8, 8)]

    stored_rows = generate_random_history(
        rng, generate_random_logs(rng, keys, 110, [model.EPOCH, *days[:10]])
    )
    events = generate_random_logs(rng, keys, 190, days[5:]) + [
        row[:4] for row in rng.sample(stored_rows, 60)
    ]
    events += [
        ("silent", PREVIOUS_NOON_MS, "d", "p"),
        ("rig", PREVIOUS_NOON_MS, "d", "no sessions"),
        ("rig", 2_086_000_000_000, "a", "p"),
    ]
    raw_rows = []
    for event in events:
        arrival_date = model.epoch_ms_to_date(event[1]) + timedelta(
            days=rng.choice([1, 1, 1, 1, 1, 1, 0, 2, 5, 6, -1])
        )
        arrival_date = min(max(arrival_date, RUN_DATE), days[-1])
        fields = list(event)
        if arrival_date.day % 2 == 0 and rng.random() < 0.05:
            fields[rng.randrange(4)] = fields[rng.randrange(4)] = None
        file_name = rng.choice(
            [
                "one.csv",
                "one.csv",
                "_two [x]*.csv",
                "marked.csv",
                "blocked.csv",
                "late.csv",
                "x.csv.tmp",
            ]
        )
        raw_rows.append((*fields, arrival_date, _path("raw", arrival_date, file_name)))
    original_rows = [
        row for row in raw_rows if row[5] == _path("raw", RUN_DATE, "late.csv")
    ]
    redelivered_files = {
        "again.csv": original_rows,
        "unlisted.csv": original_rows[::-1],
        "more.csv": original_rows + original_rows[:1],
    }
    for file_name, rows in redelivered_files.items():
        raw_rows += [
            (*row[:4], days[10], _path("raw", days[10], file_name)) for row in rows
        ]
    rng.shuffle(raw_rows)

    day_start_ms = model.start_of_day_ms(RUN_DATE)
    return {
        "raw_logs": raw_rows,
        "session_logs": stored_rows,
        "csv_lines": _generate_csv_lines(
            rng, [row for row in events if "\n" not in row[0] + row[3]]
        ),
        "storage_listing": _listing(raw_rows, days),
        "run_schedule": [
            (9, RUN_DATE, day_start_ms + 5),
            (4, RUN_DATE, day_start_ms + 100),
            (3, RUN_DATE, day_start_ms + 100),
            (1, RUN_DATE, day_start_ms + 200),
            (7, days[10], day_start_ms + 9 * DAY_MS),
            (8, date(2021, 3, 2), 0),
            (2, date(1970, 1, 3), 0),
        ],
        "job_profiles": [
            ("", None, None, None),
            ("../no gap", 0, 0, ["c", "c", None]),
            ("negative", -1, 2, ["a", ""]),
            ("passive", 5, -3, []),
            ("huge", 2**31 - 1, 2**31 - 1, None),
        ],
    }


def _path(zone: str, day: date, file_name: str) -> str:
    return f"data/{zone}/{day:year=%Y/month=%m/day=%d}/{file_name}"


def _listing(raw_rows: list[tuple], days: list[date]) -> list[tuple]:
    entries = []
    for arrival_date, path in sorted(
        {row[4:] for row in raw_rows if "unlisted" not in row[5]}
    ):
        modified_ms = model.start_of_day_ms(arrival_date) + (
            100 if "one" in path else 300 if "late" in path else 150
        )
        entries.append((path, False, 10, modified_ms))
        if "marked" in path or "blocked" in path:
            entries.append(
                (
                    f"{path}.processed",
                    "blocked" in path,
                    arrival_date.day % 2,
                    modified_ms + arrival_date.day % 3 - 1,
                )
            )
    for day in [*days, date(2021, 2, 28), date(2021, 2, 23)]:
        file_names = [
            "a.parquet",
            ".parquet",
            "a.parquet.crc",
            "deep/b.parquet",
            "c.PARQUET",
            "new\nline.parquet",
        ]
        entries += [
            (_path("processed", day, file_name), False, day.day, 0)
            for file_name in file_names
        ]
        entries.append((_path("processed", day, "folder.parquet"), True, 0, 0))
    unexpected_paths = [
        "data/raw/year=2021/month=02/day=29/x.csv",
        "data/raw/year=2021/month=4/day=14/x.csv",
        "data/raw/year=0000/month=01/day=01/x.csv",
        "data/raw/year=2021/month=04/x.csv",
        "data/raw/year=2021/month=04/day=14/x.csv\n",
        "data/raw/year=2021/month=04/day=14/gone.csv.processed",
        "data/raw/year=2021/month=04/day=14/gone.csv.processed.processed",
        "data/rawer/year=2021/month=04/day=14/x.csv.processed",
    ]
    return entries + [(path, False, 0, 0) for path in unexpected_paths]


def _generate_csv_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    def to_quoted_line(*values):
        return ",".join('"' + str(value).replace('"', '""') + '"' for value in values)

    header = "device_id,timestamp,event,product"
    misquoted_lines = ['d",1,a,p', '"d"x,1,a,p', '"d,1,a,p']
    malformed_lines = [
        "",
        " ",
        header,
        "d,1,a",
        "d,1,a,p,",
        *misquoted_lines,
        "d,1,,p",
        'd,"",a,p',
        ",,,",
    ]
    timestamps = [
        "+1",
        " 1",
        "1.0",
        "1e3",
        "-",
        "\u0661",
        "9223372036854775808",
        "-0",
        "0" * 30 + "7",
        "1\r",
    ]
    lines_by_file = {
        "plain": [
            header,
            *malformed_lines,
            *(f"007,{text},a,null" for text in timestamps),
            'a\\,"5",a," "',
        ],
        "quoted": [
            '\ufeff"DEVICE_ID","Timestamp",event,product',
            *(to_quoted_line(*row) for row in rng.sample(events, 150)),
        ],
        "turned": [
            "product,extra,event,timestamp,device_id",
            *(to_quoted_line(p, "", e, t, d) for d, t, e, p in events[:150]),
        ],
        "long": [header, to_quoted_line('x"' * 20_000, 1, "a", "p")],
        "short_header": ["device_id,timestamp,event", "", "d,1,a"],
        "doubled_header": [f"{header},EVENT", "d,1,a,p,a"],
        "padded_header": [f" {header}", "d,1,a,p"],
        "broken_header": [f'{header},"', "d,1,a,p,x"],
        "header_only": [header],
    }
    rows = [
        (f"{name}.csv", line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, ("headless.csv", 2, header), ("headless.csv", 3, "d,1,a,p")]
