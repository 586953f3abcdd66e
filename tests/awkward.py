"""Small random tables with low-cardinality values, so that nulls, ties, duplicates and boundary values are common.

All data here, including the malformed JSON, is synthetic test data.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tablewatch.queries.inputs import TABLE_SCHEMAS
from tablewatch.schemas import NAME_COLUMNS, STAGING_RULES
from tests.builders import make_arrow_table, at

_HOT_TABLE = ("shop", "sales", "clicks")
_TABLES = [
    ("shop", "sales", "orders"),
    ("shop", "sales", "Orders"),
    ("shop", "sales", "orders "),
    ("shop", "sales", ""),
    ("shop", "sales", None),
    ("shop", "sales", "_prepx"),
    ("shop", "sales_prep", "x"),
    ("shop", "sales", "\U0001f4e6" * 255 + "a"),
    ("shop", "sales", "\U0001f4e6" * 255 + "b"),
    ("shop", "sales", "～"),
    ("shop", " Sales", "orders"),
    ("shop", None, "sales"),
    (None, "sales", "orders"),
    (None, "sales", "café"),
    (None, "sales", "café"),
    ("depot", "scratch", "notes"),
    (None, None, None),
]
_RISKS = [
    "spill|7|2025-02-15 12:00:00",
    "spill|007|2025-02-15 12:00:00",
    "lock|1|2025-02-01 00:00:00",
    " |999999999|2025-03-09 02:30:00",
    "lock|2|1969-12-31 23:59:59",
    "|1|2025-02-01 00:00:00",
    "lock|1234567890|2025-02-01 00:00:00",
    "lock|١|2025-02-01 00:00:00",
    "lock|1|2025-02-30 00:00:00",
    "lock|1|2025-02-01 00:00:00\n",
    "lock|1|2025-02-01 00:00:00|",
    "lock|1|2025-02-01 00:00:00.5",
]
_STYLES = [
    "EVEN",
    "ALL",
    "KEY(id)",
    "AUTO(KEY(id))",
    "AUTO(AUTO(ALL))",
    "even",
    "KEY(" + "k" * 60 + ")",
    None,
]
_TIME_JITTER = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]


def generate_tables(seed: int) -> dict[str, pa.Table]:
    """Generate every input table that the built-in queries read."""
    rng = Random(seed)
    table_rows = {
        "stats_log": generate_log_rows(rng),
        "stats_live": _generate_live_rows(rng),
        "stats_inbox": _generate_inbox_rows(rng),
        "stored_current": generate_current_rows(rng),
        "stored_history": generate_history_rows(rng),
        "monitored_schemas": _generate_allow_list_rows(),
        "manifest_files": _generate_manifest_rows(rng),
        "table_specs": _generate_spec_rows(rng),
        "data_files": _generate_file_rows(rng),
    }
    return {
        name: make_arrow_table(TABLE_SCHEMAS[name], rows)
        for name, rows in table_rows.items()
    } | _generate_other_tables(rng)


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of two Parquet files with small row groups."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        midpoint = table.num_rows // 2
        for part, rows in enumerate((table.slice(0, midpoint), table.slice(midpoint))):
            pq.write_table(
                rows,
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                row_group_size=100,
            )
    return str(data_dir)


def generate_log_rows(rng: Random) -> list[dict]:
    """Generate overlapping batches with tied timestamps and out-of-order IDs; one table has a third of the rows."""
    rows = []
    for step in range(-12, 100):
        for _ in range(rng.randrange(4, 14)):
            observed_at = at(
                12 * (step + rng.choice([0] * 8 + [-3, -1, 1, 2])) + 2.5
            ) + rng.choice(_TIME_JITTER)
            batch = {
                "batch_id": _maybe_null(rng, step * 7 % 113),
                "observed_at": _maybe_null(rng, observed_at),
            }
            rows.append(_generate_statistics(rng) | batch)
    steady_row = _generate_statistics(rng) | {
        "database_name": "depot",
        "schema_name": "sales",
        "table_name": "steady",
    }
    for day in range(52):
        growth = {
            "size_mb": 100 + day,
            "estimated_visible_rows": 1000 + day + 900 * (day == 30),
        }
        rows.append(
            steady_row
            | growth
            | {"batch_id": 1000 + day, "observed_at": at(24 * day + 9)}
        )
    return _with_duplicates(rng, rows)


def generate_current_rows(rng: Random) -> list[dict]:
    """Generate current-table rows with duplicate keys, null timestamps and a high-water mark early in the log."""
    timestamps = [
        _maybe_null(rng, at(12 * rng.randrange(-14, 3) + 2.5)) for _ in range(20)
    ]
    return _with_duplicates(
        rng, [_generate_staged_row(rng) | {"last_analyzed_at": ts} for ts in timestamps]
    )


def generate_history_rows(rng: Random) -> list[dict]:
    """Generate history rows with gaps, overlaps, inverted intervals and multiple open versions.

    Some rows are later than the high-water mark.
    """
    rows = []
    for _ in range(150):
        days = rng.choice([0, 2, 2, 5, 11, 11, 16.5, 20, 30, 30] * 4 + [32.125, 45])
        start = datetime(2025, 1, 30) + timedelta(days) + rng.choice(_TIME_JITTER)
        end = rng.choice(
            [
                None,
                None,
                *(
                    start + timedelta(duration)
                    for duration in (-1, 0, 2, 3, 6, 9, 10, 28)
                ),
            ]
        )
        timestamps = {
            "last_analyzed_at": start,
            "updated_at": start,
            "valid_from": start,
            "valid_to": end,
        }
        rows.append(
            _generate_staged_row(rng) | timestamps | {"scd_id": str(rng.randrange(100))}
        )
    return _with_duplicates(rng, rows)


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def _biased_choice(rng: Random, default: object, *alternatives: object) -> object:
    return default if rng.random() < 0.85 else rng.choice(alternatives)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_names(rng: Random) -> dict:
    return dict(
        zip(NAME_COLUMNS, _HOT_TABLE if rng.random() < 1 / 3 else rng.choice(_TABLES))
    )


def _generate_statistics(rng: Random) -> dict:
    names = _generate_names(rng)
    table_id = len(str(names))
    return names | {
        "table_id": _biased_choice(rng, table_id, table_id + 1, None),
        "encoded": "Y",
        "diststyle": _biased_choice(rng, "EVEN", *_STYLES),
        "sortkey1": _biased_choice(
            rng, "id", "AUTO(SORTKEY)", "AUTO(SORTKEY(id))", None
        ),
        "sortkey_num": 1,
        "size_mb": rng.choice(
            [100] * 8 + [0, 50, 51, 89, 90, 110, 111, 199, 200, None]
        ),
        "pct_used": _biased_choice(rng, Decimal("0.5"), Decimal(0), None),
        "unsorted": _biased_choice(
            rng, Decimal("19.99"), Decimal(20), Decimal(75), None
        ),
        "stats_off": _maybe_null(rng, Decimal(rng.randrange(12))),
        "tbl_rows": 1000,
        "skew_rows": _biased_choice(rng, None, Decimal(4), Decimal("1.25")),
        "estimated_visible_rows": _biased_choice(rng, 1000, 0, 2**53, None),
        "risk_event": _biased_choice(rng, None, *_RISKS),
        "create_time": _biased_choice(
            rng, at(2.5), datetime(1969, 12, 31, 23, 59, 59, 500), None
        ),
    }


def _generate_staged_row(rng: Random) -> dict:
    raw = _generate_statistics(rng)
    return {
        name: (
            raw[source][: dtype.length]
            if isinstance(raw.get(source), str)
            else raw.get(source)
        )
        for source, name, dtype in STAGING_RULES
    }


def _generate_live_rows(rng: Random) -> list[dict]:
    rows = [
        row | {"table_id": row["table_id"] or 1}
        for row in (_generate_statistics(rng) for _ in range(30))
    ]
    rounding_edges = {
        "unsorted": Decimal("19.995"),
        "estimated_visible_rows": Decimal("-2.5"),
        "stats_off": Decimal("999.9949"),
    }
    overflows = {
        "stats_off": Decimal("999.995"),
        "estimated_visible_rows": Decimal(2**63) - Decimal("0.5"),
    }
    diststyle_rows = [
        rows[2] | {"table_name": f"styled_{i}", "diststyle": style}
        for i, style in enumerate(_STYLES)
    ]
    edge_rows = [
        rows[0] | rounding_edges | {"schema_name": "sales"},
        rows[1] | overflows | {"schema_name": "scratch"},
    ]
    return _with_duplicates(rng, rows + diststyle_rows + edge_rows)


def _generate_inbox_rows(rng: Random) -> list[dict]:
    invalid_cases = [
        {"size_mb": "12"},
        {"unsorted": 999.995},
        {"observed_at": "2025-02-30 00:00:00"},
        {"table_name": 5},
    ]
    edge_cases = [{"size_mb": 2.5}, {"pct_used": 5e-05}, {"collector": {"build": [7]}}]
    payloads = [None, "", "[]", "7", '{"database_name": "sh']
    for _ in range(80):
        fields = _generate_statistics(rng) | {
            "observed_at": at(2.5) + rng.choice(_TIME_JITTER)
        }
        fields |= {
            name: float(value)
            for name, value in fields.items()
            if isinstance(value, Decimal)
        }
        payloads.append(
            json.dumps(
                fields | _biased_choice(rng, {}, *invalid_cases, *edge_cases),
                default=str,
            )
        )
    payloads += rng.choices(payloads, k=20)
    return [
        {"line_id": i, "received_at": at(i), "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def _generate_allow_list_rows() -> list[dict]:
    groups = {
        "production": ["sales", "sales"],
        "external": ["sales"],
        "staging": ["sales_prep"],
        "sources": ["idle"],
    }
    return [
        {"group_name": group, "schema_name": schema}
        for group, schemas in groups.items()
        for schema in schemas
    ]


def _generate_manifest_rows(rng: Random) -> list[dict]:
    table_keys = [*_TABLES[:8], ("shop", "sales", 5), (" ", "sales", "orders")]
    entries = [
        dict(zip(("database", "schema", "table"), key)) for key in table_keys
    ] + [None, 5, "text", []]
    texts = [
        None,
        "",
        "[]",
        json.dumps(entries[0]),
        json.dumps(entries) + "]",
        json.dumps(entries)[:-1],
    ]
    texts += [
        json.dumps(rng.choices(entries, k=12), indent=rng.choice([None, 2]))
        for _ in range(5)
    ]
    return [
        {"manifest_id": i, "file_name": f"{i}.json", "json_text": text}
        for i, text in enumerate(texts)
    ]


def _generate_spec_rows(rng: Random) -> list[dict]:
    return [
        _generate_names(rng)
        | {
            "spec_id": spec_id,
            "folder": f"lake/{spec_id}",
            "sort_keys": rng.choice(
                [None, [], ["id"], ["id", "id"], [None, "id"], ["ID"], ["note"]]
            ),
            "dist_key": rng.choice([None, None, "id", ""]),
            "analyzed_rows": rng.choice([None, 0, -5, 800, 1600, 2**62]),
            "create_time": rng.choice([None, at(2.5)]),
        }
        for spec_id in range(30)
    ]


def _generate_file_rows(rng: Random) -> list[dict]:
    def generate_column_chunk() -> dict | None:
        metadata = {
            "column_name": rng.choice(["id", "note"]),
            "codec": rng.choice(["ZSTD", "zstd", "gzip", "Uncompressed", "none"]),
            "compressed_bytes": rng.choice([0, 8, 8, 801]),
            "max_length": rng.randrange(50),
        }
        return _maybe_null(
            rng, {name: _maybe_null(rng, value) for name, value in metadata.items()}
        )

    rows = []
    for file_id in range(200):
        key_min = rng.randrange(0, 400, 10)
        footer = {
            "spec_id": rng.choice([0, rng.randrange(25), rng.randrange(1, 40)]),
            "bucket_no": rng.randrange(3),
            "file_rows": rng.choice([0, 200, 201]),
            "deleted_rows": rng.choice([0, 0, 200]),
            "key_min": key_min,
            "key_max": key_min + rng.choice([-5, 0, 5, 5, 10, 45]),
            "chunks": [generate_column_chunk() for _ in range(rng.randrange(3))],
        }
        modified_at = (
            datetime(2025, 3, 28)
            + timedelta(rng.randrange(36))
            + rng.choice(_TIME_JITTER)
        )
        file_bytes = rng.choice([0, 1, 2**20, 5 * 2**20])
        file_status = {
            "file_path": f"lake/{file_id}",
            "file_bytes": file_bytes,
            "modified_at": modified_at,
        }
        rows.append(
            {"file_id": file_id}
            | file_status
            | {name: _maybe_null(rng, value) for name, value in footer.items()}
        )
    return [
        *rows,
        rows[0]
        | {"file_id": -1, "spec_id": 1, "key_min": -(2**63), "key_max": 2**63 - 1},
    ]


def _generate_other_tables(rng: Random) -> dict[str, pa.Table]:
    def sample_column(*values: object) -> list:
        return rng.choices([*values, None], k=300)

    keys = range(-9, 12)
    texts = ["", "abc", "éé", "R", "F", "r ", "error"]
    dates = [datetime(1999, 12, 31), datetime(2000, 1, 1), datetime(2000, 4, 2, 2, 30)]
    columns_by_table = {
        "orders": {
            "o_orderkey": range(300),
            "o_custkey": sample_column(*range(-9, 90)),
            "o_orderstatus": sample_column(*texts),
            "o_orderdate": sample_column(*dates),
        },
        "lineitem": {
            "l_orderkey": sample_column(*keys),
            "l_partkey": sample_column(*keys),
            "l_linenumber": sample_column(1, 9),
            "l_returnflag": sample_column(*texts),
        },
        "events": {
            "event_id": rng.choices(range(5), k=300),
            "ts": sample_column(*map(at, range(30))),
            "user_id": sample_column(1, 1, 2, -3),
            "event_type": sample_column("view", "view", "error"),
            "value": sample_column(0.5, 2.0, float("nan")),
        },
        "customer": {"zone": ["abc", None], "area": ["abc", "a"]},
        "documents": {
            "text": sample_column(*texts),
            "odd.name": sample_column("abcde"),
        },
        "pages": {"html": pa.array([None, None], pa.string())},
        "conversations": {"text": ["", ""]},
        "part": {"p_name": sample_column(*texts)},
        "embeddings": {"vec_id": [1, 2], "embedding": [[0.5], None]},
    }
    return {name: pa.table(columns) for name, columns in columns_by_table.items()}
