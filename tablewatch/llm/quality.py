"""Rule-based quality filtering, with thresholds compiled into a single projection of built-in functions."""

import operator
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import matching_labels
from tablewatch.llm.text import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    evaluate_once,
    count_matches,
    text_or_empty,
    split_words,
)


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds on a metric, applied to texts with at least ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("repeat_word_ratio", most=0.3),
)

DEFAULT_RULES = (
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbol_ratio", most=0.15),
    QualityRule("stop_word_ratio", least=0.02, from_words=50),
    QualityRule("echo_word_ratio", most=0.4),
    QualityRule("upper_case_ratio", most=0.4),
    QualityRule("non_letter_ratio", most=0.5),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.5),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that it for was on with as be by at this are from or have not "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par pas au sur avec "
    "de la que el en y a los se del las un por con no una su para es al".split()
)

REPEAT_WINDOW = 8
COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator).
_RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "echo_word_ratio": ("n_echo_words", "n_words"),
    "upper_case_ratio": ("n_upper_case_words", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    base_rules: Sequence[QualityRule] = BASE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct column; see ``compute_text_quality``. No shuffle is required."""
    return docs.withColumn(
        "quality", compute_text_quality(text_or_empty(), rules, base_rules, stop_words)
    )


def compute_text_quality(
    text: Column,
    rules: Sequence[QualityRule],
    base_rules: Sequence[QualityRule],
    stop_words: Collection[str],
) -> Column:
    """Return a struct of counts, ratios, ``failed_rules`` (metric names), and the ``base_failed`` and ``kept`` flags.

    A rule may reference any count or ratio. Lines without words are ignored. ``n_repeat_words`` is the number of words
    covered by an eight-word window that occurs at least twice in the text, including its first occurrence.
    ``echo_word_ratio`` is the fraction of words equal to the preceding word. For a text without words, all counts and
    ratios are 0, which fails the default base rules.
    """
    if unknown := {rule.measure for rule in (*base_rules, *rules)} - {
        *COUNT_METRICS,
        *_RATIO_METRICS,
    }:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNT_METRICS}
        metrics |= {
            name: F.zeroifnull(F.try_divide(counts[num], counts[denom]))
            for name, (num, denom) in _RATIO_METRICS.items()
        }
        failed = _failed_metrics([*base_rules, *rules], metrics)
        return F.struct(
            *(value.alias(name) for name, value in metrics.items()),
            failed.alias("failed_rules"),
            (F.size(_failed_metrics(base_rules, metrics)) > 0).alias("base_failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = F.struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    return evaluate_once(
        evaluate_once(
            parsed,
            lambda doc: _compute_counts(
                doc["text"], doc["words"], doc["lines"], stop_words
            ),
        ),
        evaluate_rules,
    )


def _failed_metrics(rules: Sequence[QualityRule], metrics: dict[str, Column]) -> Column:
    violations: dict[str, list[Column]] = {}
    for rule in rules:
        out_of_bounds = (metrics[rule.measure] < F.lit(rule.least)) | (
            metrics[rule.measure] > F.lit(rule.most)
        )
        violations.setdefault(rule.measure, []).append(
            out_of_bounds & (metrics["n_words"] >= rule.from_words)
        )
    return matching_labels(
        {
            name: reduce(operator.or_, conditions)
            for name, conditions in violations.items()
        }
    ).cast("array<string>")


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    # Enumerating the stop words' case variants is much cheaper than lowercasing every word.
    case_variants = sorted(
        {
            case_fn(word)
            for word in stop_words
            for case_fn in (str.lower, str.capitalize, str.upper)
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_non_letters": count_matches(r"[^a-z\x20\x09-\x0D\p{L}]", text),
        "n_symbols": count_matches(SYMBOL_PATTERN, text),
        "n_upper_case_words": count_matches(r"\p{Lu}{2}[^\x20\x09-\x0D]*", text),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(case_variants))),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate windows. Window strings are built and sorted only if two windows share a hash."""

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window_text.alias("window"), start.alias("start"))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(windows), _duplicate_window_starts),
        _count_covered_words,
    )
    has_duplicate_hashes = F.size(F.array_distinct(_window_hashes(words))) < F.size(
        words
    )
    return F.when(has_duplicate_hashes, n_covered).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word using prefix doubling. Windows at the end of the text are truncated."""

    def double_span(hashes: Column, span: int) -> Column:
        return evaluate_once(
            hashes,
            lambda arr: F.zip_with(
                arr, F.slice(arr, span + 1, F.size(arr)), _combine_hashes
            ),
        )

    return reduce(
        double_span, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word))
    )


def _combine_hashes(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _duplicate_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_windows, i - 1)["window"],
            F.get(sorted_windows, i + 1)["window"],
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count each window's words up to the next window's start. ``least`` ignores the null after the last window."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
