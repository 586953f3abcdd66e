"""Pure-Python reference implementation that replays batches sequentially, used to verify the set-based replay."""

from collections.abc import Iterable

from pyspark.sql.types import VarcharType

from tablewatch.schemas import (
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    NAME_COLUMNS,
    STAGING_RULES,
    TRACKED_COLUMNS,
)
from tests.compare import nulls_lowest

COMPARED_HISTORY_COLUMNS = [name for name in HISTORY_COLUMNS if name != "scd_id"]


def values(row: dict, columns: Iterable[str]) -> tuple:
    """Return the row's values for the given columns."""
    return tuple(row.get(name) for name in columns)


def replay(
    log: list[dict], current: list[dict], history: list[dict], schemas: set[str]
) -> tuple[list, list]:
    """Apply all pending batches and return the current rows and the SCD Type 2 history rows, excluding ``scd_id``."""
    history = [dict(row) for row in history]
    _apply_snapshot(
        history, _get_latest_rows(row for row in current if row["last_analyzed_at"])
    )
    pending = [
        row
        for row in log
        if row["batch_id"] is not None
        and _is_above_high_water_mark(row["observed_at"], current)
    ]
    for _, batch_id in sorted(
        {
            (_get_batch_start_time(pending, row["batch_id"]), row["batch_id"])
            for row in pending
        }
    ):
        staged = [
            _stage_row(row)
            for row in pending
            if row["batch_id"] == batch_id and row["schema_name"] in schemas
        ]
        upserts = _get_latest_rows(
            [
                row
                for row in staged
                if _is_above_high_water_mark(row["last_analyzed_at"], current)
            ]
        )
        current = [
            row for row in current if values(row, NAME_COLUMNS) not in upserts
        ] + list(upserts.values())
        _apply_snapshot(history, upserts)
    return [values(row, CURRENT_COLUMNS) for row in current], [
        values(row, COMPARED_HISTORY_COLUMNS) for row in history
    ]


def _get_batch_start_time(rows: list[dict], batch_id: int):
    return min(row["observed_at"] for row in rows if row["batch_id"] == batch_id)


def _is_above_high_water_mark(timestamp, current: list[dict]) -> bool:
    return timestamp is not None and all(
        timestamp > row["last_analyzed_at"]
        for row in current
        if row["last_analyzed_at"]
    )


def _stage_row(raw_row: dict) -> dict:
    staged = {"last_analyzed_at": raw_row["observed_at"]}
    for source_col, target_col, dtype in STAGING_RULES:
        value = raw_row.get(source_col)
        staged[target_col] = (
            value[: dtype.length] if value and isinstance(dtype, VarcharType) else value
        )
    return staged


def _get_latest_rows(rows: Iterable[dict]) -> dict[tuple, dict]:
    sorted_rows = sorted(
        rows,
        key=lambda row: nulls_lowest(
            values(row, ["last_analyzed_at", *CURRENT_COLUMNS])
        ),
    )
    return {values(row, NAME_COLUMNS): row for row in sorted_rows}


def _apply_snapshot(history: list[dict], rows_by_key: dict[tuple, dict]) -> None:
    for key, row in rows_by_key.items():
        analyzed_at = row["last_analyzed_at"]
        versions = [
            version for version in history if values(version, NAME_COLUMNS) == key
        ]
        if any(version["valid_from"] >= analyzed_at for version in versions):
            continue
        for version in versions:
            if version["valid_to"] is None and values(
                version, TRACKED_COLUMNS
            ) != values(row, TRACKED_COLUMNS):
                version["valid_to"] = analyzed_at
        if all(version["valid_to"] is not None for version in versions):
            history.append(
                row
                | {
                    "updated_at": analyzed_at,
                    "valid_from": analyzed_at,
                    "valid_to": None,
                }
            )
