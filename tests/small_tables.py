"""Small synthetic test tables covering the edge cases their schemas allow.

The data is deliberately skewed: one feed has most of the rows and many jobs, a third of the rows
are duplicates of a single record, and one job has most of the commits and launches. Nulls, ties
and extreme values appear wherever they are allowed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HIGHEST, LOWEST

START_TIME = datetime(2024, 1, 1)
START_EPOCH_SECONDS = 1704067200

NAMES = [
    None,
    "",
    " ",
    " Ann",
    "Ann",
    "ann ",
    "NULL",
    "\\N",
    'a"b',
    "x,y",
    "É",
    "E\u0301",
    "\uffee",
    "🌱",
]
IDS = [None, "", "0", "7", "07", "7 ", "8", "9"]
INVALID_CURSORS = [
    None,
    "",
    " 12",
    "12\n",
    "1.0",
    "-",
    "٣",
    "2024-01-05",
    str(HIGHEST + 1),
]
EDGE_CASE_CURSORS = [
    "+7",
    "007",
    "0",
    "-5",
    str(LOWEST),
    str(HIGHEST),
    "253402300799",
    "1711929600",
]
HEADERS = [
    "id,first_name,last_name,timestamp",
    "\ufeffid,first_name,last_name,timestamp",
    'TIMESTAMP,"Last_Name",id,channel,id',
    "id,first_name,last_name,tımestamp",
    'id,"first_name,last_name,timestamp',
    "\ufeff",
    "",
]
MALFORMED_LINES = ['1,"a,b,5', '1,a"b,c,5', '"1"x,a,b,5']
EDGE_CASE_LINES = [
    "",
    " ",
    ",,,",
    "1,a",
    *MALFORMED_LINES,
    '#,"""",\\,+05,x',
    '"",a,"b,c","6"',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "text": pa.string(),
    "time": pa.timestamp("us"),
    "date": pa.date32(),
    "money": pa.decimal128(12, 2),
    "flag": pa.bool_(),
    "double": pa.float64(),
    "floats": pa.list_(pa.float32()),
}
_TABLE_SCHEMAS = {
    "feed_rows": "feed_id:bigint id:text first_name:text last_name:text ts_text:text arrived_at:time",
    "extract_jobs": "job_id:text feed_id:bigint source_type:text source_path:text "
    "header_option:text cursor_column:text chunk_size:int",
    "offset_commits": "job_id:text run_seq:bigint offset_value:bigint rows_in:bigint "
    "output_path:text committed_at:time",
    "chunk_outputs": "output_path:text id:text first_name:text last_name:text ts:bigint",
    "job_launches": "launch_id:bigint job_id:text started_at:time ended_at:time outcome:text "
    "rows_read:bigint error_text:text",
    "csv_files": "file_id:bigint file_name:text header_option:text landed_at:time",
    "csv_lines": "file_id:bigint line_no:bigint line_text:text",
    "db_people": "person_id:bigint first_name:text last_name:text updated_at:time created_on:date "
    "balance:money is_active:flag note:text",
    "people_mirror": "person_id:bigint first_name:text last_name:text updated_at:time",
    "db_transactions": "txn_id:bigint began_at:time ended_at:time outcome:text",
    "db_changes": "change_id:bigint txn_id:bigint person_id:bigint operation:text first_name:text "
    "last_name:text updated_at:time",
    "events": "event_id:bigint ts:time user_id:bigint event_type:text value:double props:text",
    "embeddings": "vec_id:bigint embedding:floats label:int",
    "orders": "o_orderkey:bigint o_custkey:bigint o_totalprice:double o_orderdate:time",
    "lineitem": "l_orderkey:bigint l_partkey:bigint l_linenumber:int l_shipdate:time",
    "customer": "c_custkey:bigint c_name:text c_nationkey:int",
    "nation": "n_nationkey:int n_name:text",
}


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    for table_name, schema_spec in _TABLE_SCHEMAS.items():
        fields = [column.split(":") for column in schema_spec.split()]
        schema = pa.schema(
            [(field_name, _ARROW_TYPES[type_name]) for field_name, type_name in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feed_rows = _generate_feed_rows(rng)
    jobs = _generate_jobs(rng)
    commits = _generate_commits(rng, jobs)
    return {
        "feed_rows": feed_rows,
        "extract_jobs": jobs,
        "offset_commits": commits,
        "chunk_outputs": _generate_outputs(rng, feed_rows, commits),
        "job_launches": _generate_launches(rng),
        **_generate_csv_tables(rng),
        **_generate_people_tables(rng),
        **_generate_misc_tables(rng),
        **_generate_change_log(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Draw a timestamp from a small set to produce ties. One value falls in a daylight saving gap."""
    if rng.random() < 0.1:
        return datetime(2024, 3, 10, 2, 30)
    return START_TIME + timedelta(
        days=rng.randrange(0, 93, 3), microseconds=rng.choice([0, 0, 1, 999999])
    )


def _maybe_null(rng: random.Random, value, null_probability: float = 0.1):
    return None if rng.random() < null_probability else value


def _random_epoch_seconds(rng: random.Random) -> int:
    return START_EPOCH_SECONDS + rng.randrange(0, 92 * 86400, 43200)


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        arrived_at = _random_timestamp(rng)
        recent_ts = (
            START_EPOCH_SECONDS
            + (arrived_at - START_TIME).days * 86400
            - rng.choice([0, 0, 60, 7200, 172800])
        )
        cursors = [
            str(recent_ts),
            str(_random_epoch_seconds(rng)),
            rng.choice(INVALID_CURSORS),
            rng.choice(EDGE_CASE_CURSORS),
        ]
        [ts_text] = rng.choices(cursors, [12, 5, 1, 1])
        names = rng.choice(NAMES), rng.choice(NAMES[:3])
        rows.append(
            (
                rng.choice([1, 1, 1, 2, 3, -4]),
                rng.choice(IDS),
                *names,
                ts_text,
                arrived_at,
            )
        )
    rows += [(1, "7", "Ann", None, "1705622400", datetime(2024, 1, 19))] * 250
    rows += [
        (5, "1", None, None, "bad", START_TIME),
        (6, None, None, None, "1704067200", START_TIME),
    ]
    rng.shuffle(rows)
    return rows


def _generate_jobs(rng: random.Random) -> list[tuple]:
    feed_ids = [1] * 12 + [2, 2, 3, -4, -4, -4, 5, 6, 99, None, None, 2]
    return [
        (
            f"{rng.choice(['job', 'Job', 'a_b'])}_{i}",
            feed_id,
            rng.choice(["csv"] * 6 + ["mysql", "CSV", None]),
            None,
            None,
            rng.choice(["timestamp"] * 8 + ["", None]),
            rng.choice([1, 2, 7, 7, 30, 30, 300, 2**31 - 1, 0, -1, None]),
        )
        for i, feed_id in enumerate(feed_ids)
    ]


def _generate_commits(rng: random.Random, jobs: list[tuple]) -> list[tuple]:
    commits = []
    for job_id in [*(job[0] for job in jobs), "retired"]:
        for _ in range(60 if job_id == jobs[0][0] else rng.choice([0, 1, 2, 2, 6])):
            offsets = [
                _random_epoch_seconds(rng),
                0,
                -5,
                1705622400,
                HIGHEST,
                9999999999,
            ]
            [offset] = rng.choices(offsets, [12, 1, 1, 2, 1, 2])
            path = rng.choice([f"{job_id}_{offset}"] * 4 + ["shared", None])
            rows_in = _maybe_null(rng, rng.randrange(12))
            commits.append(
                (
                    job_id,
                    rng.randrange(1, 12),
                    offset,
                    rows_in,
                    path,
                    _random_timestamp(rng),
                )
            )
    return commits + rng.sample(commits, 10)


def _generate_outputs(
    rng: random.Random, feed_rows: list[tuple], commits: list[tuple]
) -> list[tuple]:
    records = [
        (*row[1:4], int(row[4])) for row in feed_rows if (row[4] or "").startswith("17")
    ]
    paths = sorted({commit[4] for commit in commits} - {None}) + ["orphan"]
    rows = [
        (path, *rng.choice(records)) for path in paths for _ in range(rng.randrange(8))
    ]
    rows += [("shared", *rng.choice(records)) for _ in range(150)]
    return rows + [
        (commit[4], None, "cut", None, commit[2])
        for commit in commits[::5]
        if commit[4]
    ]


def _generate_launches(rng: random.Random) -> list[tuple]:
    launches = []
    for launch_id in [LOWEST, HIGHEST, *range(150)]:
        started_at = _random_timestamp(rng) + timedelta(minutes=rng.choice([0, 30, 60]))
        ended_at = started_at + timedelta(minutes=rng.choice([-5, 0, 30, 60, 61, 9000]))
        outcome = rng.choice(
            ["committed", "committed", "empty", "failed", "Committed", None]
        )
        job_id = rng.choice(["a", "a", "a", "A", "b", f"once{launch_id}"])
        result_fields = _maybe_null(rng, rng.randrange(1000)), _maybe_null(
            rng, f"error {launch_id}", 0.7
        )
        launches.append(
            (
                launch_id,
                job_id,
                started_at,
                _maybe_null(rng, ended_at),
                outcome,
                *result_fields,
            )
        )
    return launches


def _generate_csv_tables(rng: random.Random) -> dict[str, list[tuple]]:
    header_options = ["true"] * 14 + ["false", None, "TRUE"] * 2
    files = [
        (i, "same name.csv", option, _random_timestamp(rng))
        for i, option in enumerate(header_options, -2)
    ]
    lines = []
    for file_index, file_id in enumerate([*(file[0] for file in files[:-1]), 77]):
        if file_index != 8:
            lines.append((file_id, 1, HEADERS[file_index % len(HEADERS)]))
        for line_no in rng.sample(
            range(2, 200), 120 if file_index == 0 else rng.randrange(9)
        ):
            data_line = f"{rng.randrange(3)},Ann,,{rng.choice(['5', '5', '-1', ' 5', _random_epoch_seconds(rng)])}"
            lines.append(
                (
                    file_id,
                    line_no,
                    rng.choice([data_line] * 12 + EDGE_CASE_LINES + HEADERS[:1]),
                )
            )
    return {"csv_files": files, "csv_lines": lines}


def _generate_people_tables(rng: random.Random) -> dict[str, list[tuple]]:
    notes = [*NAMES, "a\r\nb", "\r", "\n", "\t", '"', "#", "\\", "x" * 9000]
    people = [
        (
            person_id,
            rng.choice(NAMES),
            rng.choice(NAMES),
            _maybe_null(
                rng,
                rng.choice([datetime(2024, 1, 19, 0, 0, 0, 1), _random_timestamp(rng)]),
            ),
            _maybe_null(rng, date(2020, 2, 29)),
            _maybe_null(rng, Decimal(rng.choice(["-0.10", "0.00", "9999999999.99"]))),
            _maybe_null(rng, rng.random() < 0.5),
            rng.choice(notes),
        )
        for person_id in [-(10**15), 0, *range(3, 240, 3), 10**15]
    ]
    mirror_rows = [
        (person[0], rng.choice([person[1]] * 4 + [None, ""]), person[2], person[3])
        for person in people[5:]
        if person[3] is None or person[3] < datetime(2024, 3, 1)
    ]
    stale_rows = [
        (person[0], "old", None, START_TIME)
        for person in people
        if person[3] and person[3].month == 3
    ]
    return {
        "db_people": people,
        "people_mirror": [*mirror_rows, *stale_rows[::2], (1, "gone", None, None)],
    }


def _generate_misc_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_nullable_ts() -> datetime | None:
        return _maybe_null(rng, _random_timestamp(rng))

    vectors = [None, [], [None, 1.5], [float("nan"), float("inf"), -0.0]]
    return {
        "events": [
            (
                rng.randrange(3),
                random_nullable_ts(),
                _maybe_null(rng, 1, 0.5),
                rng.choice(NAMES),
                _maybe_null(rng, 0.5),
                None,
            )
            for _ in range(300)
        ],
        "embeddings": [
            (key, rng.choice(vectors), _maybe_null(rng, 1))
            for key in [LOWEST, *range(-5, 6), HIGHEST]
        ],
        "orders": [
            (
                key,
                rng.choice([1, 1, 1, 2, 3, 9, None]),
                _maybe_null(rng, 1.25),
                random_nullable_ts(),
            )
            for key in range(60)
        ],
        "lineitem": [
            (
                rng.choice([7, rng.randrange(70)]),
                _maybe_null(rng, 1),
                rng.randrange(2),
                random_nullable_ts(),
            )
            for _ in range(200)
        ],
        "customer": [(1, "One", 1), (2, None, 9), (3, "Three", None)],
        "nation": [(1, "Here")],
    }


def _generate_change_log(rng: random.Random) -> dict[str, list[tuple]]:
    outcomes = ["committed"] * 5 + ["rolled_back", "Committed", None]
    transactions = [
        (txn_id, START_TIME, _random_timestamp(rng), rng.choice(outcomes))
        for txn_id in range(-3, 40)
    ]
    changes = [
        (
            change_id,
            rng.choice([7, rng.randrange(45)]),
            rng.choice([3, rng.randrange(40)]),
            rng.choice(["insert", "update", "delete"]),
            rng.choice(NAMES),
            rng.choice(NAMES),
            _maybe_null(rng, _random_timestamp(rng)),
        )
        for change_id in range(200)
    ]
    return {"db_transactions": transactions, "db_changes": changes}
