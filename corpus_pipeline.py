"""Pipeline that filters, deduplicates, mixes and packs raw documents into a training sequence layout.

Each stage takes ``(spark, docs, data_dir)`` and consumes the full output of the previous stage. All but the last return
rows of ``docs`` with their columns unchanged. See ``tablewatch.llm`` for null, duplicate and empty-table handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablewatch.llm import exact_dedup, jaccard_join, language_id, mixing
from tablewatch.llm.queries import SOURCE_WEIGHTS, packing_layout
from tablewatch.llm.work import work_tables
from tablewatch.queries.inputs import load
from tablewatch.session import build_session
from tablewatch.workspace import write_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled rows and drop texts that are not mostly in one known language.

    Texts with no letters are always dropped. If no row has a label, all other texts are kept.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row appears zero to three times with its original id."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row's chunks into 2,048-token sequences; ``repeat`` distinguishes copies of the same document."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``data_dir``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, data_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with work_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return write_scratch(final_stage(spark, docs, data_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new Parquet folder for the place of every piece"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
