"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa et al., 2005).

1. Identical texts are deduplicated. Each distinct text gets a label of ``depth`` MinHash values in each tree.
2. Each tree is a trie, stored as sorted labels and partitioned by subtree. Matched prefixes are shortened until pairs
   at the threshold are found with the target recall, or until a node's texts are already connected.
3. Texts whose signatures could belong to a similar pair form a candidate group. Only those texts are fetched, once,
   and all similarities within a group are computed exactly, which also finds pairs that every tree missed.

Pairs are never materialized as rows: a task emits a link count and one edge per text. A skewed subtree or candidate
group that is too large for one task (``crowded``) is first split into *core* texts near its centre, which need not be
compared with each other, and the remaining *fringe* texts. Only pairs that include a fringe text are compared, in
tiles of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.corpus import (
    join_on_doc,
    collapse_duplicates,
    select_keyed_texts,
    replicate_rows,
    expand_duplicates,
)
from tablewatch.llm.kernels.arrays import map_blocks
from tablewatch.llm.kernels.forest import (
    find_trie_edges,
    minhash_signatures,
    is_near_centroid,
    verify_tiles,
    rebatch_by_tile,
)
from tablewatch.llm.text import valid_utf8_text
from tablewatch.llm.work import MaterializeFn, get_shuffle_partitions, work_tables
from tablewatch.operators.components import find_component_roots
from tablewatch.workspace import materialize

_BLOCK_BYTES = 2 << 20
_SIGNATURES_PER_TEXT = 4
_MARGIN_STDDEVS = 5
_CENTROID_SAMPLES = 5


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. ``block_texts`` is the number of texts per block; a task compares two blocks at a time."""

    trees: int = 32
    depth: int = 8
    target_recall: float = 0.9999
    block_texts: int = 256
    seed: int = 0

    def recall(self, similarity: float, prefix: int) -> float:
        """Return the probability that two texts of this similarity share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix) ** self.trees

    def shortest_prefix(self, threshold: float) -> int:
        """Return the length that prefixes must be shortened to in order to reach the target recall."""
        for prefix in range(self.depth, 0, -1):
            if self.recall(threshold, prefix) >= self.target_recall:
                return prefix
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall} at {threshold}"
        )

    def min_agreement(self, threshold: float) -> int:
        """Return the minimum number of matching MinHash values, for a miss rate of about 1e-6 at the threshold."""
        mean = self.trees * self.depth * threshold
        return math.floor(mean - _MARGIN_STDDEVS * math.sqrt(mean * (1 - threshold)))


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Link and cluster rows whose sets of lowercase word shingles have a Jaccard similarity of at least ``threshold``.

    For each row, returns ``doc_id``, ``n_links`` (the number of other rows linked to it, including exact duplicates and
    repeated rows), ``class_id`` (the smallest ID in its connected component), ``class_size`` and ``kept`` (true for the
    first row of each cluster), plus the columns required by ``replicate_rows``.

    A text with fewer than ``shingle_words`` words is a single shingle, so all null, empty and blank texts form one
    cluster. There are no false positives. Run time is linear in the number of exact and very close duplicates. For a
    group's loosely similar texts, it is proportional to their number times the group size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words positive")
    with work_tables(docs.sparkSession) as save:
        signatures = save(
            collapse_duplicates(_compute_signatures(docs, shingle_words, forest))
        )
        deduped = signatures.groupBy("digest", "signature").agg(
            F.min("doc").alias("doc"), F.sum("repeats").alias("copies")
        )
        texts = save(deduped.withColumn("text_id", F.monotonically_increasing_id()))
        candidate_groups = _find_components(
            _find_candidate_edges(texts, threshold, forest, save), save
        )
        candidates = save(
            texts.select("doc", "text_id", "copies").join(candidate_groups, "text_id")
        )
        members = save(
            join_on_doc(select_keyed_texts(docs), candidates)
            .withColumn("text", valid_utf8_text())
            .drop("doc")
            .distinct()
        )
        links = save(
            _compute_exact_links(members, threshold, shingle_words, forest, save)
        )
        clusters = signatures.select("digest", "doc", "repeats").join(
            _summarize_clusters(texts, links, save), "digest", "left"
        )
        clusters = materialize(clusters.drop("digest"))
    first_doc = F.coalesce("first", "doc")
    return expand_duplicates(clusters).select(
        "doc.doc_id",
        first_doc["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        ((F.col("doc") == first_doc) & (F.col("repeat") == 0)).alias("kept"),
        *("doc", "repeats"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the first row of each ``find_near_duplicates`` cluster, with all its original columns."""
    return replicate_rows(
        docs,
        find_near_duplicates(docs, threshold, shingle_words, forest),
        F.col("kept"),
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    num_hashes = forest.trees * forest.depth
    seed = forest.seed

    @F.arrow_udf("binary")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(
            lambda block: minhash_signatures(block, shingle_words, num_hashes, seed),
            texts,
            _BLOCK_BYTES,
        )

    return select_keyed_texts(docs).select(
        "doc",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        minhash_udf(valid_utf8_text()).alias("signature"),
    )


def _find_candidate_edges(
    texts: DataFrame, threshold: float, forest: LSHForestConfig, save: MaterializeFn
) -> DataFrame:
    """Find edges between candidate duplicates. Signatures are shuffled only to subtrees with more than one text."""
    prefix = forest.shortest_prefix(threshold)
    min_matches = forest.min_agreement(threshold)

    def label_prefix(length: int) -> Column:
        return F.substring("signature", F.col("tree") * forest.depth + 1, length)

    leaves = texts.withColumn("tree", F.explode(F.lit(list(range(forest.trees)))))
    leaves = leaves.select(
        "text_id", "tree", F.xxhash64("tree", label_prefix(prefix)).alias("group")
    )
    load = F.lit(1 / (_SIGNATURES_PER_TEXT * forest.block_texts))
    subtrees = leaves.groupBy("group").agg(
        F.count("*").alias("size"), F.min("text_id").alias("root")
    )
    subtrees = save(
        subtrees.filter(F.col("size") > 1)
        .withColumn("crowded", F.col("size") * load > 1)
        .drop("size")
    )
    entries = leaves.join(subtrees, "group").join(
        texts.select("text_id", "signature"), "text_id"
    )
    entries = save(entries.withColumn("label", label_prefix(forest.depth)).drop("tree"))

    # In a skewed subtree, connect the core texts directly to the root (the smallest text_id).
    centres = texts.select(
        F.col("text_id").alias("root"), F.col("signature").alias("centre")
    )
    positions = F.lit(list(range(1, forest.trees * forest.depth + 1)))
    matches = F.filter(
        positions,
        lambda pos: F.substring("signature", pos, 1) == F.substring("centre", pos, 1),
    )
    skewed = entries.filter("crowded").join(centres, "root")
    skewed = save(
        skewed.withColumn("core", F.size(matches) >= min_matches).drop("centre")
    )
    trie_edges = _assign_tiles(
        entries.filter("NOT crowded"), skewed, load, save, "label"
    ).mapInArrow(
        lambda batches: (
            find_trie_edges(tiles, prefix, min_matches)
            for tiles in rebatch_by_tile(batches)
        ),
        "text_id long, root long",
    )
    return trie_edges.unionByName(skewed.filter("core").select("text_id", "root"))


def _compute_exact_links(
    members: DataFrame,
    threshold: float,
    shingle_words: int,
    forest: LSHForestConfig,
    save: MaterializeFn,
) -> DataFrame:
    """Verify candidates and return rows of ``text_id``, a connected ``root`` and a partial ``links`` count.

    Summing ``links`` per text gives its number of links to other texts. Jaccard distance is a metric, so by the
    triangle inequality all texts within half the maximum distance of a centroid are linked to each other. The
    centroid is the set of shingles that occur in the majority of a small sample of members.
    """

    @F.arrow_udf("boolean")
    def is_core_udf(groups: pa.Array, texts: pa.Array, samples: pa.Array) -> pa.Array:
        return is_near_centroid(
            groups, texts, samples, shingle_words, (1 + threshold) / 2
        )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_tile(batches):
            yield from verify_tiles(tiles, shingle_words, threshold)

    load = F.least(
        F.greatest(
            F.octet_length("text") / _BLOCK_BYTES, F.lit(1 / forest.block_texts)
        ),
        F.lit(1.0),
    )
    sample_ids = F.array(
        *(
            F.min_by("text_id", F.xxhash64("text_id", F.lit(seed)))
            for seed in range(_CENTROID_SAMPLES)
        )
    )
    group_loads = members.groupBy("group").agg(
        F.sum(load).alias("load"), sample_ids.alias("drawn")
    )
    skewed_groups = save(group_loads.filter(F.col("load") > 1))
    sampled = members.join(
        skewed_groups.select(F.explode("drawn").alias("text_id")),
        "text_id",
        "left_semi",
    )
    samples = save(sampled.groupBy("group").agg(F.collect_list("text").alias("sample")))
    skewed = save(
        members.join(samples, "group")
        .withColumn("core", is_core_udf("group", "text", "sample"))
        .drop("sample")
    )

    core = skewed.filter("core").select("text_id", "group", "copies")
    core_stats = save(
        core.groupBy("group").agg(
            F.min("text_id").alias("root"), F.sum("copies").alias("rows")
        )
    )
    core_links = core.join(core_stats, "group").select(
        "text_id", "root", (F.col("rows") - F.col("copies")).alias("links")
    )
    tiles = _assign_tiles(
        members.join(skewed_groups, "group", "left_anti"), skewed, load, save
    )
    verified_links = tiles.mapInArrow(
        verify_partition, "text_id long, root long, links long"
    )
    return verified_links.unionByName(core_links.filter(F.col("links") > 0))


def _assign_tiles(
    unskewed: DataFrame,
    skewed: DataFrame,
    load: Column,
    save: MaterializeFn,
    *sort_cols: str,
) -> DataFrame:
    """Assign the members of each ``group`` to tiles, then repartition and sort each partition by group and tile.

    An unskewed group is a single tile. In a skewed group, fringe and core rows are hashed into separate blocks with a
    total ``load`` of about 1 each, and each fringe block forms a tile with every block. A group's tiles are assigned
    to consecutive partitions.
    """
    is_core = F.col("core")
    fringe_blocks = F.col("fringe_blocks")
    total_blocks = F.col("blocks")
    blocks_needed = [
        F.ceil(F.sum(F.when(condition, load).otherwise(0)))
        for condition in (~is_core, is_core)
    ]
    block_counts = save(
        skewed.groupBy("group").agg(
            blocks_needed[0].alias("fringe_blocks"), sum(blocks_needed).alias("blocks")
        )
    )
    row_hash = F.xxhash64("text_id", "group")
    block = F.when(
        is_core, fringe_blocks + F.pmod(row_hash, total_blocks - fringe_blocks)
    ).otherwise(F.pmod(row_hash, fringe_blocks))
    other_blocks = F.sequence(
        F.lit(0), F.when(is_core, fringe_blocks).otherwise(total_blocks) - 1
    )
    with_counts = skewed.join(block_counts.filter(fringe_blocks > 0), "group")
    paired = with_counts.select(
        *unskewed.columns, block.alias("block"), F.explode(other_blocks).alias("other")
    )
    paired = paired.unionByName(
        unskewed.withColumns({"block": F.lit(0), "other": F.lit(0)})
    )

    low = F.least("block", "other")
    high = F.greatest("block", "other")
    tiled = paired.withColumns(
        {"tile": F.shiftright(high * (high + 1), 1) + low, "across": low != high}
    )
    num_partitions = get_shuffle_partitions(unskewed)
    partition_id = F.pmod(F.hash("group") + F.col("tile"), F.lit(num_partitions)).cast(
        "int"
    )
    return (
        tiled.drop("other")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("group", "tile", *sort_cols)
    )


def _find_components(edges: DataFrame, save: MaterializeFn) -> DataFrame:
    """Return the connected component (``group``) of every ``text_id`` that is connected to another."""
    roots = find_component_roots(edges, "text_id", "root", save)
    return save(
        roots.union(roots.select("root", "root").distinct()).toDF("text_id", "group")
    )


def _summarize_clusters(
    texts: DataFrame, links: DataFrame, save: MaterializeFn
) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the cluster's ``first`` document per duplicated or linked ``digest``."""
    link_counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    joined = texts.join(
        link_counts.join(_find_components(links, save), "text_id"), "text_id", "left"
    ).select(
        *("digest", "doc", "copies"),
        F.coalesce("group", "text_id").alias("group"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    linked = save(joined.filter(F.col("n_links") > 0))
    clusters = save(
        linked.groupBy("group").agg(
            F.min("doc").alias("first"), F.sum("copies").alias("class_size")
        )
    )
    return linked.join(clusters, "group").select(
        "digest", "n_links", "first", "class_size"
    )
