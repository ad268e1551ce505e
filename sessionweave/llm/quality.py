"""Quality filtering: remove non-prose lines, then reject documents that lose too many words.

The rules follow C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). They are all row-level expressions,
so no shuffle is needed and each document is processed independently.
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.reuse import prevent_inlining, let
from sessionweave.llm.frames import WORD_PATTERN, text_or_empty

# Web page link and button labels, matched against entire lines.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "subscribe",
    "share",
    "read more",
    "click here",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
)

# Phrases found in legal notices and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = rf"{_SYMBOL_PATTERN}|[!?]{{2}}"
_NOISE_CHAR_PATTERN = r"[#*$%&|<>!?]"
_MENU_SEPARATORS = "|>»›·•"
_WORD_CHAR_PATTERN = r"\S"
_COMPLETE_SENTENCES_PATTERN = r"""(?s)\A.*(?:[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟])"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality filters.

    Attributes:
        min_words: Minimum number of words per document.
        repeat_window: N-gram size for repetition checks. A word is repeated if it is in an n-gram that recurs.
        max_repeat_percent: Maximum percentage of repeated words per document.
        max_noise_per_word: Maximum symbols and doubled punctuation per word before a line fails the punctuation rule.
        min_finished_share: Minimum fraction of a line that must be in complete sentences to pass the punctuation rule.
        max_menu_item_words: Maximum average words per item for a line of three or more items to count as navigation.
        navigation_labels: A line consisting only of one of these labels counts as navigation.
        max_boilerplate_words: Maximum number of words for a line with a boilerplate phrase to count as boilerplate.
        boilerplate_phrases: Phrases that indicate boilerplate, matched case-insensitively.
        max_lost_share: Maximum fraction of a document's words that can be removed before it is rejected.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_noise_per_word: float = 0.5
    min_finished_share: float = 0.3
    max_menu_item_words: int = 3
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_boilerplate_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4


DEFAULT_QUALITY_RULES = QualityRules()


def judge_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Add quality metrics for ``text``, a ``clean_text`` column with failing lines removed, and a ``kept`` flag.

    Metrics on the full text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` and ``base_failed`` (too short or too repetitive). Cleaning metrics
    are ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``, which count each line under the
    first rule it fails, and ``n_lost_words``, the number of words in those lines.

    Every row, including duplicates, is evaluated independently and returned. Null text is treated as empty and fails
    as too short. Blank lines are preserved. Input columns with the same names as the added columns are overwritten.
    """
    text = text_or_empty()
    lines = F.transform(F.split(text, "\n"), lambda line: _classify_line(line, rules))
    metrics_expr = let(
        _extract_words(text),
        lambda words: let(
            lines,
            lambda classified: _compute_quality_metrics(text, words, classified, rules),
        ),
    )
    # Stage the metrics in "kept", which is overwritten below, to avoid name collisions with the caller's columns.
    with_metrics = docs.withColumn("kept", prevent_inlining(metrics_expr))
    metrics = F.col("kept")
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (
        metrics["n_lost_words"] <= rules.max_lost_share * n_words
    )
    metric_columns = {
        name: metrics[name] for name in with_metrics.schema["kept"].dataType.names
    }
    return with_metrics.withColumns(
        {**metric_columns, "base_failed": base_failed, "kept": passes_filters}
    )


def _compute_quality_metrics(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    def count_failed_lines(reason: str) -> Column:
        return F.size(
            F.filter(lines["fault"], lambda line_reason: line_reason == reason)
        )

    def count_duplicates(items: Column) -> Column:
        return F.size(items) - F.size(F.array_distinct(items))

    may_repeat = let(_window_hashes(words, rules.repeat_window), count_duplicates) > 0
    failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            F.filter(lines["text"], lambda line: line.rlike(_WORD_CHAR_PATTERN)),
            count_duplicates,
        ),
        "n_repeat_words": F.when(
            may_repeat, _count_repeated_words(words, rules.repeat_window)
        ).otherwise(0),
        **{
            f"n_{reason}_lines": count_failed_lines(reason)
            for reason in ("navigation", "boilerplate", "punctuation")
        },
        "n_lost_words": F.size(_extract_words(F.concat_ws(" ", failed_lines))),
    }
    clean_text = F.array_join(
        F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
    )
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        clean_text.alias("clean_text"),
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Return the line's ``text`` and removal reason (``fault``), if any. Cheap prechecks skip counting for prose."""
    n_words = F.size(_extract_words(line))
    is_menu = reduce(operator.or_, map(line.contains, _MENU_SEPARATORS)) & let(
        F.regexp_count(line, F.lit(rf"\s[{_MENU_SEPARATORS}]\s")),
        lambda n_separators: (n_separators >= 2)
        & (n_words - n_separators <= rules.max_menu_item_words * (n_separators + 1)),
    )
    is_nav_label = line.rlike(
        rf"(?iu)\A\W*+{_build_alternation_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_short = line.rlike(rf"\A(?:\s*+\S++){{0,{rules.max_boilerplate_words}}}+\s*+\z")
    is_boilerplate = is_short & line.rlike(
        rf"(?iu)\b{_build_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    is_noisy = line.rlike(_NOISE_CHAR_PATTERN) & (
        F.regexp_count(line, F.lit(_NOISE_PATTERN)) > rules.max_noise_per_word * n_words
    )
    sentence_chars = F.length(F.regexp_extract(line, _COMPLETE_SENTENCES_PATTERN, 0))
    is_incomplete = ~line.endswith(".") & (
        sentence_chars < rules.min_finished_share * F.length(F.rtrim(line))
    )
    reason = (
        F.when(is_menu | is_nav_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            is_noisy | (is_incomplete & line.rlike(_WORD_CHAR_PATTERN)), "punctuation"
        )
    )
    return F.struct(line.alias("text"), reason.alias("fault"))


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by repeated doubling. Unique hashes imply that no window repeats."""

    def extend_windows(hashes: Column, step: int) -> Column:
        def combine(left: Column, right: Column) -> Column:
            return left.bitwiseXOR(F.shiftleft(right, step))

        return let(
            hashes,
            lambda current: F.zip_with(
                current, F.slice(current, step + 1, F.size(current)), combine
            ),
        )

    hashes, current_width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes, current_width = extend_windows(hashes, step), current_width + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by duplicate windows, which are detected by sorting the windows by text."""

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, width)).alias("window"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return item["window"].isin(
                F.get(sorted_windows, idx - 1)["window"],
                F.get(sorted_windows, idx + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, idx: F.least(start - F.get(starts, idx - 1), F.lit(width)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n_words: total + n_words)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)), build_window
    )
    return let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
