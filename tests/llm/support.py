"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Input columns whose names collide with the operators' intermediate columns. They must pass through unchanged.
CONFLICTING_COLUMNS = {
    "row": 1,
    "doc": 2,
    "lines": 3,
    "found": 4,
    "place": 5,
    "block": 6,
    "address": 7,
    "row_hash": 8,
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_words(rng: random.Random, n_words):
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(random_words(random.Random(seed), n_words)) + "."


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(f"edit {seed}")
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_words(rng, 1)[0]
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"{value} AS `{name}`" for name, value in CONFLICTING_COLUMNS.items())
    )


def has_clashing_columns(row):
    return all(row[name] == value for name, value in CONFLICTING_COLUMNS.items())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df):
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))
