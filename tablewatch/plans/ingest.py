"""Ingestion jobs for collector lines and manifests."""

import logging

from pyspark.sql import DataFrame

from tablewatch.operators.staging import filter_complete_names
from tablewatch.plans.store import Store
from tablewatch.sources.inbox import (
    get_accepted_lines,
    validate_lines,
    get_rejected_lines,
)
from tablewatch.sources.log_table import append_observations
from tablewatch.sources.manifest import parse_manifest_entries, unreadable_manifests
from tablewatch.sources.tables import append_rows, replace_table
from tablewatch.workspace import materialize

logger = logging.getLogger(__name__)


def load_lines(lines: DataFrame, store: Store, load_id: str | None = None) -> None:
    """Append valid lines to the log and invalid lines to the rejects table.

    Pass a ``load_id`` to make retries of the same load idempotent.
    """
    validated = materialize(validate_lines(lines))
    append_rows(get_rejected_lines(validated), store.rejects, load_id)
    append_observations(get_accepted_lines(validated), store.log, load_id)


def load_manifests(files: DataFrame, store: Store) -> DataFrame:
    """Return the manifest entries with complete names, and record unreadable files in ``unreadable_manifests``."""
    report_table = store.table("unreadable_manifests")
    if unreadable_count := replace_table(
        unreadable_manifests(files), report_table
    ).count():
        logger.warning(
            "%d manifests could not be read; see %s",
            unreadable_count,
            report_table.qualified_name,
        )
    return filter_complete_names(parse_manifest_entries(files))
