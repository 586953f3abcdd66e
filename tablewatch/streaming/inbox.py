"""Streaming ingestion of collector lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from tablewatch.plans.store import Store
from tablewatch.schemas import BATCH_ID
from tablewatch.sources.inbox import (
    get_accepted_lines,
    validate_lines,
    get_rejected_lines,
)
from tablewatch.sources.log_table import append_observations
from tablewatch.sources.tables import append_rows, read_table
from tablewatch.streaming.deliveries import start_micro_batches
from tablewatch.workspace import materialize

_DIGEST = "payload_digest"


def stream_inbox(
    lines_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid, deduplicated payloads to the log and invalid lines to the rejects table.

    Ingested payloads are tracked by SHA-256 digest in ``loaded_payloads``, so duplicates are dropped however late they
    arrive. Unlike streaming state, that table can grow with the log, and heavily duplicated payloads are reduced
    before the shuffle.
    """
    digest_table = store.table(
        "loaded_payloads", {_DIGEST: StringType(), BATCH_ID: LongType()}
    )

    def ingest_batch(batch_df: DataFrame, micro_batch_id: str) -> None:
        validated_df = materialize(validate_lines(batch_df))
        accepted_df = get_accepted_lines(
            validated_df.withColumn(_DIGEST, F.sha2("payload", 256)), keep=[_DIGEST]
        )
        new_df = materialize(
            _deduplicate_payloads(
                accepted_df, read_table(batch_df.sparkSession, digest_table)
            )
        )
        append_rows(get_rejected_lines(validated_df), store.rejects, micro_batch_id)
        append_observations(new_df, store.log, micro_batch_id)
        # Write the digests last, so that a retry after a partial failure still treats the same payloads as new.
        append_rows(new_df.sortWithinPartitions(BATCH_ID), digest_table, micro_batch_id)

    return start_micro_batches(lines_df, ingest_batch, store.checkpoint("inbox"), every)


def _deduplicate_payloads(
    accepted_df: DataFrame, digests_df: DataFrame | None
) -> DataFrame:
    """Return the distinct payloads that have not been ingested yet.

    Identical payloads share a batch ID, so digests from older batches are not read.
    """
    min_batch_id = (
        None if digests_df is None else accepted_df.agg(F.min(BATCH_ID)).first()[0]
    )
    if min_batch_id is None:
        return accepted_df.distinct()
    return accepted_df.distinct().join(
        digests_df.filter(F.col(BATCH_ID) >= min_batch_id), _DIGEST, "left_anti"
    )
