"""Pack tokenized documents into training sequences using best-fit vector bin packing."""

import math
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.corpus import collapse_duplicates, expand_duplicates
from tablewatch.llm.kernels.sequences import Encoder, pack_best_fit, split_token_ids
from tablewatch.llm.text import valid_utf8_text
from tablewatch.llm.work import get_shuffle_partitions
from tablewatch.workspace import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class Resources(NamedTuple):
    """The resource dimensions of a sequence. ``attention`` is the sum of squared piece lengths, which is the cost of
    attention when it is masked at document boundaries."""

    tokens: float
    documents: float
    attention: float


DEFAULT_CAPACITY = Resources(tokens=2048, documents=256, attention=2048**2)
DEFAULT_WEIGHTS = Resources(tokens=1.0, documents=0.01, attention=0.01)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split it into pieces only if it exceeds ``max_tokens``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Only a document's first piece can be shorter than ``max_tokens``. A null or empty text yields
    just ``eos_token_id``, and each duplicate row gets its own pieces. The tokenizer is read from a ``tokenizers``
    library file on the submitting machine, by default under ``TOKENIZER_DIR``. No shuffle is required.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    @F.arrow_udf("array<struct<piece int, start long, length long, ids binary>>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_broadcast.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    split_token_ids(*block, max_tokens, eos_token_id)
                    for block in encoder.encode(texts)
                ]
            )

    return docs.select("doc_id", F.inline_outer(tokenize_udf(valid_utf8_text())))


def pack_pieces(
    pieces: DataFrame,
    capacity: Resources = DEFAULT_CAPACITY,
    weights: Resources = DEFAULT_WEIGHTS,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each row of ``length`` tokens a ``sequence_id`` and an ``offset``, laid out contiguously from 0.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, so each shard reflects the corpus's length
    distribution. Each shard is packed longest first, using the residual norm weighted by ``weights``, and no sequence
    exceeds ``capacity`` in any dimension. Duplicate rows are distinguished by ``repeat`` and sharded independently.
    The result does not depend on input partitioning. Raises ``ValueError`` if a length is null, non-positive or too
    large for an empty sequence.
    """
    input_df = pieces.drop("repeat", "sequence_id", "offset")
    deduplicated = materialize(
        collapse_duplicates(input_df.select(F.struct("*").alias("row")))
    )
    length = F.col("row.length").cast("long")
    max_length = (
        min(capacity.tokens, math.isqrt(int(capacity.attention)))
        if capacity.documents >= 1
        else 0
    )
    n_pieces, n_invalid = deduplicated.agg(
        F.sum("repeats"), F.count_if(~F.zeroifnull(length).between(1, max_length))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have between 1 and {max_length} tokens"
        )
    capacity_vector = np.array(capacity, np.int64)
    weight_vector = np.array(weights, float)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("lot", "ascending")])
        bins, offsets = pack_best_fit(
            shard["length"].to_numpy(), capacity_vector, weight_vector
        )
        assignments = {
            "sequence_id": shard["shard"].to_numpy() << 32 | bins,
            "offset": offsets,
        }
        return pa.table({"row": shard["row"], "repeat": shard["repeat"], **assignments})

    row_hash = F.xxhash64("row", "repeat")
    shard_id = F.pmod(row_hash, F.lit(math.ceil((n_pieces or 1) / shard_pieces)))
    sharded = (
        expand_duplicates(deduplicated)
        .drop("repeats")
        .withColumns({"length": length, "lot": row_hash, "shard": shard_id})
    )
    schema = (
        sharded.select("row", "repeat")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    # Use a fixed partition count, since packing costs far more per byte than adaptive query execution assumes.
    packed = (
        sharded.repartition(get_shuffle_partitions(sharded), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("row.*", "repeat", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated binary ``ids`` and ordered ``doc_ids`` and ``lengths``."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
