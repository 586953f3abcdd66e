"""Removing lines that repeat an earlier line up to a few edits, by a deletion-neighbourhood join.

A *variant* of a line is what is left after cutting k gaps into it, each deleting one character or none. Two lines are
within k edits exactly if they share a variant: a gap that deletes on both sides is a substitution, and one that deletes
on one side is an insertion. So all lines with one variant are near each other, and each is compared with the earliest
of them only, never with all.

A line has about twice as many variants per gap as characters, too many to shuffle. Gaps therefore start out wide,
deleting whole blocks, and are narrowed step by step wherever two different lines still share the variant. Lines that
share a variant share all its wider forms, so nothing is lost. Only built-in functions are used.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.corpus import join_on_doc, document_key, select_keyed_texts
from tablewatch.llm.text import WORD_PATTERN, evaluate_once
from tablewatch.llm.work import MaterializeFn, work_tables
from tablewatch.workspace import materialize

_MAX_BLOCKS_PER_GAP = 64


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Every row, without the lines of its ``text`` that are within ``max_edits`` of an earlier line of the input.

    Lines end at ``\\n`` and are ordered by document and position; an edit inserts, deletes or replaces a code point.
    Blank lines and those shorter than ``min_chars`` always stay. ``removed_lines`` lists the positions removed, from
    0. A null text stays null, a document that loses all lines becomes empty, and repeats of a document all get the
    same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    with work_tables(docs.sparkSession) as save:
        places = _find_duplicate_positions(
            select_keyed_texts(docs), max_edits, min_chars, save
        ).select("place.*")
        removed = materialize(
            places.groupBy("doc").agg(
                F.sort_array(F.collect_set("number")).alias("removed")
            )
        )

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.concat_ws("\n", F.transform(numbers, lambda number: lines[number]))

    rows = join_on_doc(
        docs.select(document_key().alias("doc"), F.struct("*").alias("row")),
        removed,
        "left",
    )
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        evaluate_once(F.split("row.text", "\n"), remaining)
    )
    cleaned = (
        F.col("row")
        .withField("text", text)
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    return rows.select(cleaned.alias("row")).select("row.*")


def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, min_chars: int, save: MaterializeFn
) -> DataFrame:
    """The ``place`` of each line to remove. Only the first of equal lines takes part in the search for near ones."""
    line = F.col("line")
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    outlines = save(
        lines.filter(line.rlike(WORD_PATTERN) & (F.length(line) >= min_chars)).select(
            F.struct("doc", "number").alias("place"),
            F.substring(F.unhex(F.sha2(line, 256)), 1, 16).alias("digest"),
            F.array(*map(_variant_key, _initial_gaps(max_edits))).alias("keys"),
        )
    )
    firsts = save(
        outlines.groupBy("digest").agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("keys").alias("keys"),
        )
    )
    copied = firsts.filter(F.col("copies") > 1).select("digest", "first")
    copies = save(
        outlines.join(copied, "digest")
        .filter(F.col("place") != F.col("first"))
        .select("place")
    )
    if not max_edits:
        return copies
    widest = firsts.select(
        F.col("first").alias("place"), F.posexplode("keys").alias("choice", "key")
    )
    suspects = save(_filter_duplicate_variants(widest, save).select("place", "choice"))
    return copies.unionByName(
        _find_near_duplicate_positions(texts, suspects, max_edits, save)
    )


def _find_near_duplicate_positions(
    texts: DataFrame, suspects: DataFrame, max_edits: int, save: MaterializeFn
) -> DataFrame:
    lines = save(_fetch_lines(texts, suspects))
    longest = lines.agg(F.max(F.length("line"))).first()[0] or 1
    steps = math.ceil(math.log(longest / (max_edits + 1) + 2, _MAX_BLOCKS_PER_GAP))
    names = [f"gap{number}" for number in range(max_edits)]
    gaps = [F.col(name) for name in names]

    choices = zip(names, zip(*_initial_gaps(max_edits)))
    variants = suspects.join(lines, "place").withColumns(
        {n: F.array(*c)[F.col("choice")] for n, c in choices}
    )
    for steps_left in range(steps, 0, -1):
        for name in names:
            variants = variants.withColumn(
                name, F.explode(_subdivide_gap(F.col(name), steps_left))
            )
        for left, right in itertools.pairwise(gaps):
            # Wide gaps may lie in one block; single characters must differ.
            variants = variants.filter(
                right["start"] - left["start"] >= int(steps_left == 1)
            )
        keyed = save(variants.select("place", *names, _variant_key(gaps).alias("key")))
        variants = _filter_shared_variants(keyed, save).join(lines, "place")

    earliest = lines.select(
        F.col("place").alias("earliest"), F.col("line").alias("other")
    )
    pairs = variants.filter(F.col("place") != F.col("earliest")).join(
        earliest, "earliest"
    )
    return pairs.filter(_within_edit_distance(gaps)).select("place")


def _filter_duplicate_variants(variants: DataFrame, save: MaterializeFn) -> DataFrame:
    """The variants whose ``key`` occurs more than once."""
    counts = variants.groupBy("key").count()
    return variants.join(
        save(counts.filter(F.col("count") > 1).select("key")).hint("shuffle_hash"),
        "key",
    )


def _filter_shared_variants(variants: DataFrame, save: MaterializeFn) -> DataFrame:
    """The variants whose ``key`` comes from more than one line, with the ``earliest`` of those lines."""
    met = save(_filter_duplicate_variants(variants, save))
    ends = met.groupBy("key").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    return met.join(
        save(ends.filter(F.col("earliest") != F.col("latest")).drop("latest")), "key"
    )


def _fetch_lines(texts: DataFrame, places: DataFrame) -> DataFrame:
    wanted = (
        places.select("place.*")
        .groupBy("doc")
        .agg(F.collect_set("number").alias("numbers"))
    )

    def picked(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda number: F.struct(
                number.alias("number"), lines[number].alias("line")
            ),
        )

    found = join_on_doc(texts, wanted).select(
        "doc", F.inline_outer(evaluate_once(F.split("text", "\n"), picked))
    )
    return found.select(F.struct("doc", "number").alias("place"), "line").distinct()


def _make_gap(start: Column, stop: Column, pad: Column) -> Column:
    """A gap somewhere in ``[start, stop)``. One that deletes nothing has a ``pad`` of 1: positions count as if a
    character had been inserted there, so that they agree between lines of different lengths.
    """
    return F.struct(
        start.cast("int").alias("start"),
        stop.cast("int").alias("stop"),
        pad.alias("pad"),
    )


def _initial_gaps(max_edits: int) -> list[list[Column]]:
    """All ways to put k gaps into the k + 1 equal blocks of a line; at least one block is always left."""
    blocks, choices = max_edits + 1, []
    for pads in itertools.product((0, 1), repeat=max_edits):
        size = F.length("line").cast("long") + sum(pads)
        bounds = [F.floor(size * block / blocks) for block in range(blocks + 1)]
        for chosen in itertools.combinations_with_replacement(range(blocks), max_edits):
            choices.append(
                [
                    _make_gap(bounds[block], bounds[block + 1], F.lit(pad))
                    for block, pad in zip(chosen, pads)
                ]
            )
    return choices


def _subdivide_gap(gap: Column, steps_left: int) -> Column:
    """The gap's block cut into parts, so that as many more such steps lead to single characters."""
    width = F.ceil(F.pow(gap["stop"] - gap["start"], 1 - 1 / steps_left)).cast("int")
    starts = F.when(
        gap["stop"] > gap["start"], F.sequence(gap["start"], gap["stop"] - 1, width)
    )
    return F.transform(
        starts,
        lambda start: _make_gap(start, F.least(start + width, gap["stop"]), gap["pad"]),
    )


def _variant_key(gaps: Sequence[Column]) -> Column:
    """The hash of where the gaps lie and of the line's text around them."""
    line = F.col("line")
    position = F.lit(0)
    padding = F.lit(0)
    parts = []
    for gap in gaps:
        parts += [
            F.substr(line, position - padding + 1, gap["start"] - position),
            gap["start"],
            gap["stop"],
        ]
        position = gap["stop"]
        padding = padding + gap["pad"]
    return F.xxhash64(*parts, F.substr(line, position - padding + 1))


def _within_edit_distance(gaps: Sequence[Column]) -> Column:
    """Verify a pair on its text. The ends outside the gaps must be equal, which keeps ``levenshtein`` short."""
    line, other = F.col("line"), F.col("other")
    head = gaps[0]["start"]
    tail = F.length(line) + sum(gap["pad"] for gap in gaps) - gaps[-1]["stop"]
    middles = (
        F.substr(text, head + 1, F.length(text) - head - tail) for text in (line, other)
    )
    same_ends = (F.left(line, head) == F.left(other, head)) & (
        F.right(line, tail) == F.right(other, tail)
    )
    return (
        same_ends
        & (F.length(other) >= head + tail)
        & (F.levenshtein(*middles, len(gaps)) >= 0)
    )
