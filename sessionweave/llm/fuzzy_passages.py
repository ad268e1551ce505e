"""Find and remove near-duplicate passages across documents using seed-chain-align.

1. *Seed*: select the minimizers of each text's word k-grams. Each seed is joined to its first occurrence in the corpus,
   so the number of matches is linear rather than quadratic in the number of copies of a passage.
2. *Chain*: for each match between two documents, a Fenwick tree finds the best-scoring chain that precedes it in both
   texts, subject to a gap penalty (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome
   comparison", 2005).
3. *Align*: fetch and align only the words around each chain. Spans with sufficient length and identity are passages.

The short seeds of a passage may first occur in many different documents, so each is paired with a *long seed* of
``twin_words`` words, sized so that every passage contains one. The first occurrence of a long seed may itself be a
fragment too short to qualify. If a repeated long seed is not covered by any passage, every window of ``min_words``
around it becomes a seed for a second pass. This guarantees that no exact duplicate of ``min_words`` words is missed.

These sparse passes find most duplicates cheaply, but a heavily edited copy may share no minimizer with its source.
The uncovered text is therefore searched with *dense* seeds: all n-grams of a length at which every passage has an exact
match. A single dense seed triggers an alignment unless its context rules out a passage. Each is compared with all its
earlier occurrences, so a fragment cannot mask the true source. This work is quadratic in a seed's uncovered
occurrences. It is distributed across tasks in blocks and run in sequential batches (*waves*) of roughly the corpus
size, so disk usage does not grow quadratically.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, cycle, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from sessionweave.llm import arrays
from sessionweave.llm.dense_seeds import find_dense_seeds, repeated_codes
from sessionweave.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    id_from_key,
    pack,
    filter_duplicate_keys,
    text_or_empty,
    unpack,
)
from sessionweave.llm.runtime import TableWriter, prepare_workers, waves, workspace
from sessionweave.llm.seed_contexts import (
    MIN_EXACT_RUN_WORDS,
    MatchCriteria,
    find_candidate_pairs,
)
from sessionweave.llm.sieve import bloom_prefilter_docs
from sessionweave.operators.bloom import split_by_bloom_filter
from sessionweave.operators.joins import interval_join, lookup_join
from sessionweave.scratch import materialize
from sessionweave.spark import get_shuffle_partitions

_ARROW_PASSAGE_TYPE = pa.struct(
    [
        (name, pa.int32())
        for name in ("first_word", "n_words", "source_first_word", "source_n_words")
    ]
    + [("identity", pa.float64())]
)
_PASSAGES_TYPE = ArrayType(from_arrow_type(_ARROW_PASSAGE_TYPE))
_ARROW_ANCHORS_TYPE = pa.list_(
    pa.struct([("at", pa.int32()), ("source_at", pa.int32())])
)

Match = tuple[int, int]
"""A pair of word positions: one in a text and one in its source."""

# Words are fetched in fixed-size tiles, so each tile is read once regardless of how many chains reference it.
_TILE_WORDS = 64

# Bin size, in words, for the interval joins between seeds and passages.
_BIN_WORDS = 512

_SEED_PAIR_KEY = ["seed", "long_seed"]

# Approximate block size for comparing the occurrences of a dense seed. Does not affect the results.
_BLOCK_ROWS = 2048

# Size in bytes of a fetched word hash.
_WORD_BYTES = 4


class _AlignmentPoint(NamedTuple):
    """A position in an alignment, with the cumulative counts of matching words and columns before it."""

    at: int
    source_at: int
    n_equal: int
    n_columns: int


@dataclass(frozen=True)
class PassageRules:
    """Settings for duplicate passage detection. Words are split on ASCII whitespace and compared in lowercase.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum fraction of alignment columns in which both texts have the same word.
        seed_words: Seed length in words for the first pass.
        seed_window: Minimizer window size. At least one of this many consecutive k-grams is a seed.
        min_chain_words: Minimum words a chain's seeds must span to be aligned in the first pass. Skips common phrases.
        max_gap_words: Maximum gap within a chain. A gap of this length in both texts cancels the score of one match.
        max_hole_words: Maximum gap within a passage between exact runs of at least ``MIN_EXACT_RUN_WORDS`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 12
    min_chain_words: int = 16
    max_gap_words: int = 100
    max_hole_words: int = 15

    def __post_init__(self):
        if self.twin_words < self.seed_words:
            raise ValueError("min_words must hold a whole window of seeds")

    @property
    def twin_words(self) -> int:
        """Long seed length: the minimum number of words from a passage's first seed to its end."""
        return self.min_words - self.seed_window + 1

    @property
    def dense_words(self) -> int:
        """Dense seed length: the exact run length guaranteed in every passage, even with evenly spaced edits."""
        min_matching_words = math.ceil(round(self.min_words * self.min_identity, 6))
        edits_per_word = 1 / self.min_identity - 1
        run_lengths = (
            n / (math.floor(round(n * edits_per_word, 6)) + 1)
            for n in range(min_matching_words, 2 * self.min_words + 1)
        )
        return max(math.ceil(min(run_lengths)), MIN_EXACT_RUN_WORDS)

    @property
    def screen(self) -> MatchCriteria:
        return MatchCriteria(
            self.dense_words, self.min_words, self.min_identity, self.max_hole_words
        )


DEFAULT_PASSAGE_RULES = PassageRules()


def find_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_PASSAGE_RULES
) -> DataFrame:
    """Return one row per passage that duplicates part of an earlier (source) document.

    The output columns are ``doc_id``, ``source_doc_id``, ``first_word`` (zero-based), ``n_words``,
    ``source_first_word``, ``source_n_words`` and ``identity``. Passages of one document may overlap if they match in
    several places.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same id and text count as one
    document. Repeats within a document are ignored, as are all other input columns.
    """
    return _compute_passages(docs, rules).select(
        id_from_key(F.col("doc")).alias("doc_id"),
        id_from_key(F.col("source")).alias("source_doc_id"),
        *_ARROW_PASSAGE_TYPE.names,
    )


def remove_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_PASSAGE_RULES
) -> DataFrame:
    """Return all rows with the passages from ``find_passages`` removed from ``text``. Other texts are unchanged."""
    span = F.array("first_word", F.col("first_word") + F.col("n_words"))
    spans_by_doc = (
        _compute_passages(docs, rules)
        .groupBy("doc")
        .agg(F.collect_set(span).alias("spans"))
    )
    has_passages = F.col("spans").isNotNull()
    text = F.col("row.text")
    deduplicated_text = F.arrow_udf(_remove_word_spans, "string")(
        F.when(has_passages, F.make_valid_utf8(text)), "spans"
    )
    rows = lookup_join(pack(docs, doc=doc_key()), spans_by_doc, ["doc"], "left")
    return unpack(rows, text=F.when(has_passages, deduplicated_text).otherwise(text))


def collinear_chains(matches: Sequence[Match], max_gap: int) -> list[list[int]]:
    """Partition matches into chains whose positions increase in both texts. Return their indexes, best chain first.

    Each match scores ``2 * max_gap``, and each step is penalized by the total words it advances in both texts. The
    penalty is a difference of coordinate sums, so a Fenwick tree over ``y`` only needs the maximum ``score + x + y``.
    """
    columns = sorted({y for _, y in matches})
    tree = [(0, -1)] * (len(columns) + 1)
    scores = [0] * len(matches)
    predecessors = [-1] * len(matches)
    for index in sorted(
        range(len(matches)), key=lambda i: (matches[i][0], -matches[i][1])
    ):
        x, y = matches[index]
        column = node = bisect_left(columns, y)
        best = (x + y, -1)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        entry = (best[0] + 2 * max_gap, index)
        scores[index], predecessors[index] = entry[0] - x - y, best[1]
        node = column + 1
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    chains, visited = [], [False] * len(matches)
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index >= 0 and not visited[index]:
            visited[index] = True
            chain.append(index)
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(
    text: Sequence[int],
    source: Sequence[int],
    anchors: Iterable[Match],
    max_gap: float = math.inf,
) -> list[tuple[int, int, int]]:
    """Return the matching runs at, between and beyond a chain's anchors as ``(start, source_start, length)``.

    A gap longer than ``max_gap`` words with no exact run of ``MIN_EXACT_RUN_WORDS`` cannot be part of a passage, so it
    is not searched for shorter runs.
    """
    return _align_encoded(*_encode_words_as_chars(text, source), anchors, max_gap)


def _encode_words_as_chars(
    text: Sequence[int], source: Sequence[int]
) -> tuple[str, str]:
    """Encode each word as one character for substring search. Unshared words map to one sentinel per text."""
    word_to_char = dict(
        zip(
            set(text).intersection(source),
            map(chr, cycle(range(2, sys.maxunicode))),
            strict=False,
        )
    )
    return "".join(map(word_to_char.get, text, repeat("\0"))), "".join(
        map(word_to_char.get, source, repeat("\1"))
    )


def _align_encoded(
    text: str, source: str, anchors: Iterable[Match], max_gap: float
) -> list[tuple[int, int, int]]:
    runs, x, y = [], 0, 0

    def align_gap(end_x: int, end_y: int) -> None:
        text_gap = text[x:end_x]
        source_gap = source[y:end_y]
        if not text_gap or not source_gap or len(text_gap) + len(source_gap) <= 2:
            return
        if max(len(text_gap), len(source_gap)) <= max_gap or _has_min_common_run(
            text_gap, source_gap
        ):
            runs.extend(
                (x + i, y + j, length)
                for i, j, length in _find_matching_blocks(text_gap, source_gap)
            )

    for pos, source_pos in anchors:
        if pos < x or source_pos < y:
            continue
        while pos > x and source_pos > y and text[pos - 1] == source[source_pos - 1]:
            pos, source_pos = pos - 1, source_pos - 1
        align_gap(pos, source_pos)
        max_length = min(len(text) - pos, len(source) - source_pos)
        length = next(
            (n for n in range(max_length) if text[pos + n] != source[source_pos + n]),
            max_length,
        )
        runs.append((pos, source_pos, length))
        x, y = pos + length, source_pos + length
    align_gap(len(text), len(source))
    return runs


def _find_matching_blocks(text: str, source: str) -> list[tuple[int, int, int]]:
    """Return the sorted matching runs of two encoded texts by repeatedly splitting at the earliest longest match.

    Uses substring search because comparing all pairs of equal words is quadratic when a text repeats a word.
    """
    shared_positions = [pos for pos, char in enumerate(text) if char != "\0"]
    runs, gaps = [], [(0, len(text), 0, len(source))]
    while gaps:
        start, end, source_start, source_end = gaps.pop()
        source_gap = source[source_start:source_end]
        length = 0
        for pos in shared_positions[
            bisect_left(shared_positions, start) : bisect_left(shared_positions, end)
        ]:
            while (
                pos + length < end
                and (candidate := text[pos : pos + length + 1]) in source_gap
            ):
                x = pos
                y = source_start + source_gap.index(candidate)
                length = length + 1
                while (
                    x + length < end
                    and y + length < source_end
                    and text[x + length] == source[y + length]
                ):
                    length += 1
        if length:
            runs.append((x, y, length))
            if start < x and source_start < y:
                gaps.append((start, x, source_start, y))
            if x + length < end and y + length < source_end:
                gaps.append((x + length, end, y + length, source_end))
    return sorted(runs)


def _has_min_common_run(text: str, source: str) -> bool:
    parts, n = text.split("\0"), MIN_EXACT_RUN_WORDS
    return any(
        part[pos : pos + n] in source
        for part in parts
        if len(part) >= n
        for pos in range(len(part) - n + 1)
    )


def _compute_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        doc_key().alias("doc"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    with workspace(docs.sparkSession) as write_table:
        with workspace(docs.sparkSession) as write_temp_table:
            found = write_table(
                _find_sparse_passages(texts, rules, write_temp_table), "passages"
            )
        return materialize(
            _add_dense_passages(found, texts, rules, write_table).distinct(), "passages"
        )


def _find_sparse_passages(
    texts: DataFrame, rules: PassageRules, write_table: TableWriter
) -> DataFrame:
    """Find passages using minimizers and their long seeds."""
    schema = f"doc {DOC_KEY_TYPE}, at int, seed bigint, long_seed int, is_first boolean"
    seeds = write_table(
        texts.mapInArrow(partial(_find_seeds, rules=rules), schema), "seeds"
    )
    shared_seeds = write_table(
        filter_duplicate_keys(seeds, "seed", F.col("is_first").cast("int")).drop(
            "is_first"
        ),
        "shared-seeds",
    )
    chains = write_table(
        _build_chains(_find_seed_matches(shared_seeds, rules), rules), "chains"
    )
    found = write_table(
        _extract_aligned_passages(
            _group_chains_by_region(chains, rules), texts, rules, write_table
        ),
        "passages",
    )
    uncovered = write_table(
        _find_uncovered_seed_pairs(chains, found, rules), "unexplained-twins"
    )
    if uncovered.isEmpty():
        return found
    matches = _find_window_matches(
        _find_seed_pair_occurrences(uncovered, shared_seeds, write_table),
        texts,
        rules,
        write_table,
    )
    return found.union(
        _extract_aligned_passages(
            _group_chains_by_region(
                write_table(_build_chains(matches, rules), "chains"), rules
            ),
            texts,
            rules,
            write_table,
        )
    )


def _add_dense_passages(
    found: DataFrame, texts: DataFrame, rules: PassageRules, write_table: TableWriter
) -> DataFrame:
    """Add the passages detected from dense seeds that ``found`` does not cover.

    Each seed is first aligned with its earliest candidate source, then with all candidates if it remains uncovered.
    """
    texts_with_spans = _with_spans(texts, found)
    corpus_bytes = _collect_sum(texts, F.octet_length("text"))
    repeated = write_table(
        repeated_codes(texts_with_spans, corpus_bytes, rules.dense_words),
        "repeated-codes",
    )
    seeds = write_table(
        find_dense_seeds(texts_with_spans, repeated, rules.dense_words), "seeds"
    )
    with workspace(texts.sparkSession) as write_temp_table:
        contexts = _build_seed_contexts(
            seeds,
            write_temp_table(_find_uncovered_seeds(seeds), "open-seeds"),
            texts,
            rules,
            write_temp_table,
        )
        matches = _find_dense_matches(
            contexts, corpus_bytes, rules, write_table, first_only=True
        )
    if matches.isEmpty():
        return found
    found = found.union(
        _find_additional_passages(
            matches, found, texts, corpus_bytes, rules, write_table
        )
    )

    # A matched seed represents the rest of its run. A run of ``min_words`` or more would already be covered.
    runs = matches.select(
        "doc",
        F.col("at").alias("from_ms"),
        (F.col("at") + rules.min_words).alias("to_ms"),
    )
    matched_texts = _with_spans(bloom_prefilter_docs(texts, matches), found)
    uncovered = find_dense_seeds(matched_texts, repeated, rules.dense_words).where(
        "is_open"
    )
    remaining = write_table(
        interval_join(
            uncovered, runs, ["doc"], _BIN_WORDS, "at", "left_semi"
        ).distinct(),
        "open-places",
    )
    if remaining.isEmpty():
        return found
    target_seeds = write_table(remaining.select("seed").distinct(), "open-seeds")
    candidate_docs = write_table(
        lookup_join(seeds, target_seeds, ["seed"], "left_semi")
        .select("doc")
        .distinct(),
        "holders",
    )
    candidate_seeds = find_dense_seeds(
        _with_spans(bloom_prefilter_docs(texts, candidate_docs), found),
        repeated,
        rules.dense_words,
    )
    occurrences = lookup_join(
        candidate_seeds.drop("is_open"), target_seeds, ["seed"], "left_semi"
    )
    seeds = write_table(
        lookup_join(
            occurrences, remaining.select("doc", "at", "is_open"), ["doc", "at"], "left"
        ),
        "seeds",
    )
    seeds = seeds.fillna(False, "is_open")
    contexts = _build_seed_contexts(
        seeds, _find_uncovered_seeds(seeds), texts, rules, write_table
    )
    return found.union(
        _find_passages_from_all_sources(
            contexts, found, texts, corpus_bytes, rules, write_table
        )
    )


def _find_passages_from_all_sources(
    contexts: DataFrame,
    found: DataFrame,
    texts: DataFrame,
    corpus_bytes: int,
    rules: PassageRules,
    write_table: TableWriter,
) -> DataFrame:
    """Find additional passages by aligning uncovered seeds with all their candidate sources.

    Any pair may match, so documents are processed in waves of one pair per byte of text. Only the passages are
    retained after each wave.
    """
    wave_results = []
    wave_filters = waves(
        _collect_sum(contexts.where("is_open"), F.col("n_places")), corpus_bytes, "doc"
    )
    for wave_filter in wave_filters:
        wave_contexts = contexts.withColumns(
            {
                "is_open": F.col("is_open") & wave_filter,
                "n_open": F.col("n_open") / len(wave_filters),
            }
        )
        with workspace(texts.sparkSession) as write_temp_table:
            matches = _find_dense_matches(
                wave_contexts, corpus_bytes, rules, write_temp_table, first_only=False
            )
            wave_results.append(
                _find_additional_passages(
                    matches, found, texts, corpus_bytes, rules, write_table
                )
            )
    return reduce(DataFrame.union, wave_results)


def _collect_sum(rows: DataFrame, column: Column) -> int:
    return rows.select(F.sum(column)).first()[0] or 0


def _with_spans(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the word ranges covered by each text's passages, or null if it has none."""
    span = F.array("first_word", F.col("first_word") + F.col("n_words"))
    candidate_texts, unmatched_texts = split_by_bloom_filter(texts, found, ["doc"])
    texts_with_spans = lookup_join(
        candidate_texts,
        found.groupBy("doc").agg(F.collect_set(span).alias("spans")),
        ["doc"],
        "left",
    )
    return texts_with_spans.unionByName(unmatched_texts, allowMissingColumns=True)


def _find_uncovered_seeds(seeds: DataFrame) -> DataFrame:
    """Return repeated seeds with an uncovered occurrence, with total (``n_places``) and uncovered (``n_open``) counts.

    Seeds that always follow the same word are skipped, since the seed starting at that word yields the same pairs.
    """
    doc_id = F.col("doc.id")
    previous_word = F.col("before")
    is_run_start = (F.min(previous_word) != F.max(previous_word)) | F.bool_or(
        previous_word.isNull()
    )
    is_repeated = (F.count("*") > 1) & (
        F.min(doc_id) <= F.max(F.when(F.col("is_open"), doc_id))
    )
    n_occurrences = F.when(is_run_start & is_repeated, F.count("*"))
    return (
        seeds.groupBy("seed")
        .agg(n_occurrences.alias("n_places"), F.count_if("is_open").alias("n_open"))
        .dropna()
    )


def _build_seed_contexts(
    seeds: DataFrame,
    target_seeds: DataFrame,
    texts: DataFrame,
    rules: PassageRules,
    write_table: TableWriter,
) -> DataFrame:
    """Materialize all occurrences of ``target_seeds``, each with its surrounding ``context``."""
    # Sort by position so that adjacent contexts overlap and compress well.
    occurrences = F.sort_array(
        F.collect_set(F.struct("at", "seed", "is_open", "n_places", "n_open"))
    ).alias("places")
    occurrences_by_doc = write_table(
        lookup_join(seeds, target_seeds, ["seed"]).groupBy("doc").agg(occurrences),
        "wanted-contexts",
    )
    schema = f"doc {DOC_KEY_TYPE}, at int, seed bigint, is_open boolean, n_places bigint, n_open bigint, context binary"
    texts_with_seeds = (
        bloom_prefilter_docs(texts, occurrences_by_doc)
        .dropDuplicates(["doc"])
        .join(occurrences_by_doc, "doc")
    )
    return write_table(
        texts_with_seeds.mapInArrow(
            partial(_read_contexts, screen=rules.screen), schema
        ),
        "contexts",
    )


def _assign_grid_cells(contexts: DataFrame) -> DataFrame:
    """Assign each seed's occurrences to a grid that pairs every uncovered one with each other one in exactly one cell.

    Each grid row holds a block of all occurrences (flagged ``is_source``), and each ``column`` a block of the uncovered
    ones. This splits hot seeds across tasks to avoid skew, with little replication for seeds that are rarely uncovered.
    Occurrences in the same tile are colocated so that their matches can share an output row.
    """
    n_rows, n_columns = (
        F.ceil(F.col(name) / _BLOCK_ROWS) for name in ("n_places", "n_open")
    )
    base_cell = F.pmod(
        F.xxhash64("doc", F.floor(F.col("at") / _TILE_WORDS)), n_rows * n_columns
    )
    cell_index = F.col("number")
    column = base_cell % n_columns
    row_start = base_cell - column
    row_end = base_cell - column + n_columns - 1
    column_cells = F.when(
        F.col("is_open"), F.sequence(column, n_rows * n_columns - 1, n_columns)
    ).otherwise(F.array(base_cell))
    return contexts.withColumn(
        "number", F.explode(F.array_union(F.sequence(row_start, row_end), column_cells))
    ).select(
        F.xxhash64("seed", cell_index).alias("cell"),
        F.xxhash64("seed", cell_index % n_columns).alias("column"),
        cell_index.between(row_start, row_end).alias("is_source"),
        (F.col("is_open") & (cell_index % n_columns == column)).alias("is_open"),
        "doc",
        "at",
        "context",
    )


def _find_dense_matches(
    contexts: DataFrame,
    corpus_bytes: int,
    rules: PassageRules,
    write_table: TableWriter,
    first_only: bool,
) -> DataFrame:
    """Match each uncovered seed to its earlier candidate occurrences, or only to the earliest if ``first_only``.

    ``source_at`` lists positions within one source. Each wave processes whole grid columns, so it contains all matches
    for its uncovered seeds.
    """
    cells = _assign_grid_cells(contexts)
    wave_results = []
    schema = f"doc {DOC_KEY_TYPE}, at int, source {DOC_KEY_TYPE}, source_at array<int>"
    first_match = F.min(F.struct("source", "source_at")).alias("first")
    for wave_filter in waves(
        _collect_sum(cells, F.octet_length("context")), corpus_bytes, "column"
    ):
        matches = (
            cells.where(wave_filter)
            .drop("column")
            .repartition(get_shuffle_partitions(contexts.sparkSession), "cell")
            .sortWithinPartitions("cell", "doc", "at")
            .mapInArrow(
                partial(_match_cells, screen=rules.screen, first_only=first_only),
                schema,
            )
        )
        if first_only:
            matches = (
                matches.groupBy("doc", "at")
                .agg(first_match)
                .select("doc", "at", "first.*")
            )
        wave_results.append(write_table(matches, "matches"))
    return reduce(DataFrame.union, wave_results)


def _find_additional_passages(
    matches: DataFrame,
    found: DataFrame,
    texts: DataFrame,
    corpus_bytes: int,
    rules: PassageRules,
    write_table: TableWriter,
) -> DataFrame:
    """Align dense matches regardless of chain length and return the passages not fully covered by ``found``."""
    chain_udf = F.arrow_udf(
        lambda pairs: _chain_dense_matches(pairs, rules),
        ArrayType(from_arrow_type(_ARROW_ANCHORS_TYPE)),
    )
    # Matches are small but expensive to process, so set the partition count to prevent size-based coalescing.
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    match_list = F.collect_list(F.struct("at", "source_at"))
    pairs = (
        matches.repartition(n_partitions, "doc", "source")
        .groupBy("doc", "source")
        .agg(match_list.alias("matches"))
    )
    chains = pairs.select(
        "doc", "source", F.explode_outer(chain_udf("matches")).alias("anchors")
    )
    n_tiles = sum(
        tiles[1] - tiles[0] + 1
        for tiles in (F.col("region.own_tiles"), F.col("region.other_tiles"))
    )
    region_bytes = _WORD_BYTES * (
        _TILE_WORDS * n_tiles + 2 * F.size(F.flatten("chains"))
    )
    covered = _covered_spans(found).withColumns(
        {"from_ms": F.col("start"), "to_ms": F.col("end") - 1}
    )
    extends_coverage = F.col("end").isNull() | (
        F.col("first_word") + F.col("n_words") > F.col("end")
    )
    with workspace(texts.sparkSession) as write_temp_table:
        regions = write_temp_table(_group_chains_by_region(chains, rules), "regions")
        wave_results = []
        for wave_filter in waves(
            _collect_sum(regions, region_bytes), corpus_bytes, "region"
        ):
            passages = _extract_aligned_passages(
                regions.where(wave_filter).repartition(n_partitions, "region"),
                texts,
                rules,
                write_temp_table,
            )
            with_coverage = interval_join(
                passages, covered, ["doc"], _BIN_WORDS, "first_word", "left"
            )
            wave_results.append(
                write_table(
                    with_coverage.where(extends_coverage).select(*found.columns),
                    "passages",
                )
            )
    return reduce(DataFrame.union, wave_results)


def _group_chains_by_region(chains: DataFrame, rules: PassageRules) -> DataFrame:
    """Group chains by ``region``: the range of tiles around a chain in the document and in its source.

    Texts that repeat a word or line produce one chain per offset. Grouping them fetches their words only once.
    """

    def tile_range(position_field: str) -> Column:
        positions = F.col("anchors")[position_field]
        first = F.greatest(F.array_min(positions) - rules.screen.side_words, F.lit(0))
        last = (
            F.array_max(positions)
            + rules.screen.side_words
            + max(rules.seed_window, rules.dense_words)
        )
        return F.array(F.floor(first / _TILE_WORDS), F.floor(last / _TILE_WORDS))

    keys = {
        "doc": F.col("doc"),
        "source": F.col("source"),
        "own_tiles": tile_range("at"),
        "other_tiles": tile_range("source_at"),
    }
    regions = (
        chains.withColumns(keys)
        .groupBy(*keys)
        .agg(F.collect_list("anchors").alias("chains"))
    )
    return regions.select(F.struct(*keys).alias("region"), "chains")


def _extract_aligned_passages(
    regions: DataFrame, texts: DataFrame, rules: PassageRules, write_table: TableWriter
) -> DataFrame:
    """Align the chains in each region and return the resulting passages."""
    passages = F.arrow_udf(
        lambda *columns: _align_regions(*columns, rules), _PASSAGES_TYPE
    )("chains", "own", "other")
    found = _with_region_words(regions, texts, write_table).select(
        "region.doc", "region.source", F.inline_outer(passages)
    )
    return found.dropna(subset=["n_words"])


def _find_seed_matches(seeds: DataFrame, rules: PassageRules) -> DataFrame:
    """Match each short and long seed to its first occurrence, if that is in an earlier document.

    For a long seed, ``length`` is ``min_words``, the length of the passage it indicates.
    """
    first_long = seeds.groupBy(*_SEED_PAIR_KEY).agg(
        F.min(F.struct("doc", "at")).alias("long")
    )
    first_short = first_long.groupBy("seed").agg(F.min("long").alias("short"))
    first_occurrences = lookup_join(first_long, first_short, ["seed"])
    long_match = F.when(F.col("long_seed").isNotNull(), F.col("long"))
    short_match = F.col("short")
    stacked_matches = F.stack(
        F.lit(2),
        long_match,
        F.lit(rules.min_words),
        F.when(~short_match.eqNullSafe(long_match), short_match),
        F.lit(rules.seed_words),
    )
    return (
        lookup_join(seeds, first_occurrences, _SEED_PAIR_KEY)
        .select("doc", "at", stacked_matches.alias("first", "length"))
        .where(F.col("first.doc") < F.col("doc"))
    )


def _find_uncovered_seed_pairs(
    chains: DataFrame, found: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the positions of matched long seeds that no passage covers.

    The span covering a document pair's first long seed usually covers the rest, so it is checked first.
    """
    bounds = {"from_ms": F.col("start"), "to_ms": F.col("end") - rules.twin_words}
    covered = _covered_spans(found).withColumns(bounds)
    pairs = chains.where(F.size("twins") > 0).select(
        "doc", "twins", F.array_min("twins").alias("at")
    )
    outside_span = F.filter(
        "twins",
        lambda pos: F.col("end").isNull() | (pos + rules.twin_words > F.col("end")),
    )
    remaining = interval_join(pairs, covered, ["doc"], _BIN_WORDS, "at", "left").select(
        "doc", F.explode(outside_span).alias("at")
    )
    return interval_join(remaining, covered, ["doc"], _BIN_WORDS, "at", "left_anti")


def _find_seed_pair_occurrences(
    positions: DataFrame, seeds: DataFrame, write_table: TableWriter
) -> DataFrame:
    """Return the long seeds at ``positions``, flagged ``is_open``, plus all their occurrences in the corpus."""
    uncovered = write_table(
        lookup_join(
            bloom_prefilter_docs(seeds, positions),
            positions,
            ["doc", "at"],
            "left_semi",
        ),
        "open-twins",
    )
    occurrences = lookup_join(
        seeds, uncovered.select(*_SEED_PAIR_KEY).distinct(), _SEED_PAIR_KEY, "left_semi"
    )
    return uncovered.withColumn("is_open", F.lit(True)).union(
        occurrences.withColumn("is_open", F.lit(False))
    )


def _covered_spans(found: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into spans with a ``start`` and ``end``."""
    start = F.col("first_word")
    end = F.col("first_word") + F.col("n_words")
    doc_window = Window.partitionBy("doc").orderBy("first_word")
    previous_max_end = F.max(end).over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        found.withColumn(
            "start",
            F.when(previous_max_end.isNull() | (start > previous_max_end), start),
        )
        .withColumn("start", F.max("start").over(doc_window))
        .groupBy("doc", "start")
        .agg(F.max(end).alias("end"))
    )


def _find_window_matches(
    long_seeds: DataFrame,
    texts: DataFrame,
    rules: PassageRules,
    write_table: TableWriter,
) -> DataFrame:
    """Match each window around an uncovered long seed to its first occurrence, if that is in an earlier document."""
    starts = F.sequence(
        F.greatest(F.col("at") - (rules.seed_window - 1), F.lit(0)), F.col("at")
    )
    positions = F.collect_set(F.struct("at", "is_open")).alias("places")
    positions_by_doc = write_table(
        long_seeds.withColumn("at", F.explode(starts)).groupBy("doc").agg(positions),
        "wanted-windows",
    )
    read_windows = partial(_read_windows, rules=rules)
    schema = f"doc {DOC_KEY_TYPE}, at int, is_open boolean, seed bigint"
    windows = write_table(
        lookup_join(
            bloom_prefilter_docs(texts, positions_by_doc), positions_by_doc, ["doc"]
        ).mapInArrow(read_windows, schema),
        "windows",
    )
    first_occurrences = windows.groupBy("seed").agg(
        F.min(F.struct("doc", "at")).alias("first")
    )
    matches = lookup_join(windows.where("is_open"), first_occurrences, ["seed"]).where(
        F.col("first.doc") < F.col("doc")
    )
    return matches.select("doc", "at", "first", F.lit(rules.min_words).alias("length"))


def _build_chains(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the ``anchors`` of each chain that spans at least ``min_chain_words``.

    The first chain of each document pair also carries ``twins``, the positions of the pair's matched long seeds.
    A document pair has at most two matches per seed.
    """
    long_seed_positions = F.transform(
        F.filter("matches", lambda match: match[2] == rules.min_words),
        lambda match: match[0],
    )
    span = F.max(F.col("at") + F.col("length")) - F.min("at")
    pairs = matches.groupBy("doc", F.col("first.doc").alias("source")).agg(
        F.collect_set(F.array("at", "first.at", "length")).alias("matches"),
        span.alias("span"),
    )
    chain_udf = F.arrow_udf(
        lambda triples: _chain_matches(triples, rules),
        "array<array<struct<at: int, source_at: int>>>",
    )
    chains = chain_udf(F.flatten(F.sort_array("matches")))
    return (
        pairs.where(F.col("span") >= rules.min_chain_words)
        .withColumn("twins", long_seed_positions)
        .select(
            "doc",
            "source",
            "twins",
            F.posexplode_outer(chains).alias("number", "anchors"),
        )
        .where(F.col("anchors").isNotNull())
        .withColumn("twins", F.when(F.col("number") == 0, F.col("twins")))
    )


def _with_region_words(
    regions: DataFrame, texts: DataFrame, write_table: TableWriter
) -> DataFrame:
    """Add each region's words and start position (``first``) for the document (``own``) and source (``other``)."""
    region = F.col("region")

    def build_tile_request(doc_field: str, tiles_field: str) -> Column:
        return F.struct(
            region[doc_field].alias("doc"),
            F.sequence(region[tiles_field][0], region[tiles_field][1]).alias("tiles"),
        )

    def collect_words(doc_field: str) -> Column:
        tiles = F.sort_array(
            F.collect_list(
                F.when(F.col("doc") == region[doc_field], F.struct("tile", "words"))
            )
        )
        return F.struct(
            (tiles[0]["tile"] * _TILE_WORDS).alias("first"),
            F.flatten(tiles["words"]).alias("words"),
        )

    tile_requests = regions.select(
        "region",
        F.inline(
            F.array(
                build_tile_request("doc", "own_tiles"),
                build_tile_request("source", "other_tiles"),
            )
        ),
    )
    tile_requests = tile_requests.select(
        "region", "doc", F.explode("tiles").alias("tile")
    )
    tiles_by_doc = write_table(
        tile_requests.groupBy("doc").agg(F.collect_set("tile").alias("tiles")),
        "wanted-tiles",
    )
    schema = f"doc {DOC_KEY_TYPE}, tile bigint, words array<int>"
    tiles = lookup_join(
        bloom_prefilter_docs(texts, tiles_by_doc), tiles_by_doc, ["doc"]
    ).mapInArrow(_read_tiles, schema)
    words = (
        lookup_join(
            tile_requests, tiles.dropDuplicates(["doc", "tile"]), ["doc", "tile"]
        )
        .groupBy("region")
        .agg(collect_words("doc").alias("own"), collect_words("source").alias("other"))
    )
    return regions.join(words, "region")


def _find_seeds(
    batches: Iterable[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    window_words = rules.seed_words + rules.seed_window - 1
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(pc.utf8_lower(batch["text"]))
        runs = arrays.minimizer_runs(
            words.hashes, words.offsets, rules.seed_words, window_words
        )
        long_ngrams = arrays.ngram_hashes(words.hashes, rules.twin_words)
        in_bounds = runs.minimizer_at + rules.twin_words <= words.offsets[runs.text + 1]
        long_seeds = np.zeros(len(in_bounds), np.int32)
        long_seeds[in_bounds] = _truncate_hashes(
            long_ngrams[runs.minimizer_at[in_bounds]]
        )
        is_first_in_text = np.zeros(len(in_bounds), bool)
        is_first_in_text[
            np.unique(runs.minimizer + runs.text, return_index=True)[1]
        ] = True
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(runs.text),
                "at": (runs.minimizer_at - words.offsets[runs.text]).astype(np.int32),
                "seed": runs.minimizer,
                "long_seed": pa.array(long_seeds, mask=~in_bounds),
                "is_first": is_first_in_text,
            }
        )


def _read_windows(
    batches: Iterable[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(pc.utf8_lower(batch["text"]))
        row, _ = arrays.expand_counts(batch["places"].value_lengths().to_numpy())
        positions = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        starts = words.offsets[row] + positions["at"].to_numpy()
        in_bounds = starts + rules.min_words <= words.offsets[row + 1]
        seeds = arrays.ngram_hashes(words.hashes, rules.min_words)[
            starts[in_bounds]
        ].view(np.int64)
        windows = positions.add_column(0, "doc", batch["doc"].take(row)).filter(
            in_bounds
        )
        yield windows.append_column("seed", pa.array(seeds))


def _read_contexts(
    batches: Iterable[pa.RecordBatch], screen: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    width = screen.seed_words + 2 * screen.side_words
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(pc.utf8_lower(batch["text"]))
        codes = np.insert(
            (words.hashes % 255 + 1).astype(np.uint8),
            np.repeat(words.offsets, screen.side_words),
            0,
        )
        row, _ = arrays.expand_counts(batch["places"].value_lengths().to_numpy())
        occurrences = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        starts = (
            words.offsets[row] + row * screen.side_words + occurrences["at"].to_numpy()
        )
        occurrences = occurrences.add_column(0, "doc", batch["doc"].take(row))
        for block_start in range(0, len(occurrences), _BLOCK_ROWS):
            block = slice(block_start, block_start + _BLOCK_ROWS)
            windows = np.lib.stride_tricks.sliding_window_view(codes, width)[
                starts[block]
            ]
            contexts = pa.Array.from_buffers(
                pa.binary(width), len(windows), [None, pa.py_buffer(windows.tobytes())]
            )
            yield occurrences[block].append_column(
                "context", contexts.cast(pa.binary())
            )


def _match_cells(
    batches: Iterable[pa.RecordBatch], screen: MatchCriteria, first_only: bool
) -> Iterator[pa.RecordBatch]:
    def run_starts(values: np.ndarray) -> np.ndarray:
        offsets = arrays.run_offsets(values)
        return np.repeat(offsets[:-1], np.diff(offsets))

    for batch in arrays.rebatch_by_key(batches, "cell"):
        starts = run_starts(batch["cell"].to_numpy())
        doc_starts = run_starts(np.rec.fromarrays([starts, *batch["doc"].flatten()]))
        ends = np.where(
            batch["is_open"].to_numpy(zero_copy_only=False), doc_starts, starts
        )
        is_source = batch["is_source"].to_numpy(zero_copy_only=False)
        # Stable-sort sources first, so the sources from a cell's earlier documents remain a contiguous row range.
        order = np.argsort(~is_source, stable=True)
        n_sources_before = arrays.counts_to_offsets(is_source)
        contexts = arrays.flatten_to_bytes(batch["context"])[0].reshape(len(batch), -1)[
            order
        ]
        pairs = find_candidate_pairs(
            contexts,
            n_sources_before[starts[order]],
            n_sources_before[ends[order]],
            screen,
            first_only,
        )
        for rows, sources in pairs:
            rows, sources = np.divmod(
                np.sort(order[rows] * len(batch) + order[sources]), len(batch)
            )
            offsets = arrays.run_offsets(rows * len(batch) + doc_starts[sources])
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows[offsets[:-1]]),
                    "at": batch["at"].take(rows[offsets[:-1]]),
                    "source": batch["doc"].take(sources[offsets[:-1]]),
                    "source_at": pa.ListArray.from_arrays(
                        offsets, batch["at"].take(sources)
                    ),
                }
            )


def _chain_dense_matches(pairs: pa.Array, rules: PassageRules) -> pa.Array:
    """Return all chains for each document pair. Each input match is a position and a list of source positions."""
    positions, source_positions = pairs.flatten().flatten()
    occurrences = zip(positions.to_pylist(), _iter_lists(source_positions), strict=True)
    chains = []
    for n_occurrences in pairs.value_lengths().to_pylist():
        matches = sorted(
            {(x, y) for x, ys in islice(occurrences, n_occurrences) for y in ys}
        )
        chains.append(list(_split_chains_at_gaps(matches, rules)))
    return pa.array(chains, pa.list_(_ARROW_ANCHORS_TYPE))


def _iter_lists(lists: pa.Array, values: np.ndarray | None = None) -> Iterator[list]:
    """Yield each numeric Arrow list as a Python list. If given, ``values`` replaces the flattened elements."""
    values = lists.flatten().to_numpy() if values is None else values
    offsets = arrays.counts_to_offsets(lists.value_lengths().to_numpy()).tolist()
    return (values[start:end].tolist() for start, end in pairwise(offsets))


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.int32)


def _chain_matches(pairs: pa.Array, rules: PassageRules) -> pa.Array:
    """Return the chains to align for each document pair, given sorted ``(position, source_position, length)``."""
    chains = []
    for triples in pairs:
        matches = _prune_redundant_matches(
            triples.values.to_numpy().reshape(-1, 3).tolist(), rules
        )
        lengths = {(x, y): length for x, y, length in matches}
        chains.append(
            _select_covering_chains(list(_find_long_chains(lengths, rules)), lengths)
        )
    return pa.array(chains, pa.list_(_ARROW_ANCHORS_TYPE))


def _prune_redundant_matches(
    matches: list[list[int]], rules: PassageRules
) -> list[list[int]]:
    """Drop each long seed between two overlapping ones on the same diagonal, since all three belong to one run."""
    retained, n_in_run, run_diagonal = [], 0, None
    max_distance = min(rules.twin_words, rules.max_gap_words // 2)
    for match in matches:
        x, y, length = match
        diagonal = x - y if length == rules.min_words else None
        n_in_run = (
            n_in_run + 1 if diagonal is not None and diagonal == run_diagonal else 1
        )
        run_diagonal = diagonal
        if n_in_run > 2 and x - retained[-2][0] <= max_distance:
            retained.pop()
        retained.append(match)
    return retained


def _find_long_chains(
    lengths: dict[Match, int], rules: PassageRules
) -> Iterator[list[Match]]:
    for chain in _split_chains_at_gaps(list(lengths), rules):
        if (
            max(x + lengths[x, y] for x, y in chain) - chain[0][0]
            >= rules.min_chain_words
        ):
            yield chain


def _split_chains_at_gaps(
    matches: list[Match], rules: PassageRules
) -> Iterator[list[Match]]:
    for indexes in collinear_chains(matches, rules.max_gap_words):
        chain = [matches[index] for index in indexes]
        gaps = (
            max(x - prev_x, y - prev_y) for (prev_x, prev_y), (x, y) in pairwise(chain)
        )
        split_points = [i for i, gap in enumerate(gaps, 1) if gap > rules.max_gap_words]
        for start, end in pairwise([0, *split_points, len(chain)]):
            yield chain[start:end]


def _select_covering_chains(
    chains: list[list[Match]], lengths: dict[Match, int]
) -> list[list[Match]]:
    """Greedily select a small subset of chains that still covers every matched word.

    Periodic text matches its source once per period, and all those chains would align the same words.
    """
    spans = sorted(
        (x, x + lengths[x, y], chain_index)
        for chain_index, chain in enumerate(chains)
        for x, y in chain
    )
    selected, covered_end, farthest = set(), 0, (0, 0)
    for start, end, chain_index in [*spans, (math.inf, 0, 0)]:
        if start > covered_end and farthest[0] > covered_end:
            covered_end = farthest[0]
            selected.add(farthest[1])
        farthest = max(farthest, (end, chain_index))
    return [chains[chain_index] for chain_index in sorted(selected)]


def _read_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(pc.utf8_lower(batch["text"]))
        row, _ = arrays.expand_counts(batch["tiles"].value_lengths().to_numpy())
        tiles = batch["tiles"].flatten().to_numpy()
        starts = words.offsets[row] + tiles * _TILE_WORDS
        lengths = np.clip(words.offsets[row + 1] - starts, 0, _TILE_WORDS)
        tile_index, word_offset = arrays.expand_counts(lengths)
        tile_words = pa.ListArray.from_arrays(
            arrays.counts_to_offsets(lengths),
            _truncate_hashes(words.hashes[starts[tile_index] + word_offset]),
        )
        yield pa.record_batch(
            {"doc": batch["doc"].take(row), "tile": tiles, "words": tile_words}
        )


def _align_regions(
    regions: pa.Array, doc_words: pa.Array, source_words: pa.Array, rules: PassageRules
) -> pa.Array:
    chains = _iter_lists(
        regions.flatten(), np.column_stack(regions.flatten().flatten().flatten())
    )
    offsets = zip(
        *(side.field("first").to_pylist() for side in (doc_words, source_words)),
        strict=True,
    )
    texts = map(
        _encode_words_as_chars,
        *(_iter_lists(side.field("words")) for side in (doc_words, source_words)),
    )
    passages_by_region = []
    for n_chains, (offset, source_offset), encoded_pair in zip(
        regions.value_lengths().to_pylist(), offsets, texts, strict=True
    ):
        passages = set()
        for anchors in islice(chains, n_chains):
            runs = _align_encoded(
                *encoded_pair,
                ((x - offset, y - source_offset) for x, y in anchors),
                rules.max_hole_words,
            )
            passages.update(
                _find_similar_spans(
                    [(x + offset, y + source_offset, n) for x, y, n in runs], rules
                )
            )
        passages_by_region.append(sorted(passages))
    return pa.array(passages_by_region, pa.list_(_ARROW_PASSAGE_TYPE))


def _group_runs_into_islands(
    runs: list[tuple[int, int, int]], max_gap: int
) -> list[list[tuple[_AlignmentPoint, _AlignmentPoint]]]:
    """Group the endpoints of runs of at least ``MIN_EXACT_RUN_WORDS``, splitting at gaps longer than ``max_gap``."""
    islands, (end_x, end_y, _), n_equal, n_columns = [], runs[0], 0, 0
    for x, y, length in runs:
        n_equal = n_equal + length
        n_columns = n_columns + max(x - end_x, y - end_y) + length
        end_x, end_y = x + length, y + length
        if length >= MIN_EXACT_RUN_WORDS:
            start = _AlignmentPoint(x, y, n_equal - length, n_columns - length)
            if not islands or start.n_columns - islands[-1][-1][1].n_columns > max_gap:
                islands.append([])
            islands[-1].append(
                (start, _AlignmentPoint(end_x, end_y, n_equal, n_columns))
            )
    return islands


def _find_similar_spans(
    runs: list[tuple[int, int, int]], rules: PassageRules
) -> Iterator[tuple]:
    """Yield the longest spans of an alignment that satisfy ``min_identity``, from left to right.

    Each span starts and ends with an exact run of at least ``MIN_EXACT_RUN_WORDS`` words.
    """

    def identity_deficit(point: _AlignmentPoint) -> float:
        return round(rules.min_identity * point.n_columns - point.n_equal, 6)

    for island in _group_runs_into_islands(runs, rules.max_hole_words):
        suffix_min_deficits = list(
            accumulate((identity_deficit(end) for _, end in reversed(island)), min)
        )[::-1]
        previous_end = 0
        for start, _ in island:
            _, end = island[
                bisect_right(suffix_min_deficits, identity_deficit(start)) - 1
            ]
            if start.at >= previous_end and end.at - start.at >= rules.min_words:
                identity = (end.n_equal - start.n_equal) / (
                    end.n_columns - start.n_columns
                )
                yield start.at, end.at - start.at, start.source_at, end.source_at - start.source_at, identity
                previous_end = end.at


def _remove_word_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    deduplicated_texts = []
    for row, spans in enumerate(word_spans.to_pylist()):
        if spans is None:
            deduplicated_texts.append(None)
            continue
        words = arrays.split_words(texts[row : row + 1])
        byte_spans = [
            (words.starts[start], words.ends[end - 1])
            for start, end in arrays.merge_spans(spans)
        ]
        deduplicated_texts.append(
            arrays.remove_spans(texts[row].as_py().encode(), byte_spans)
        )
    return pa.array(deduplicated_texts, pa.string())
