"""Synthetic documents for testing the corpus operators."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row_no kept size length label node group bucket turn range rank position piece ids taken document "
    "rating found predicted whole left weight target _salt"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ren", "mo", "lin", "su", "ke", "dor", "vi", "an", "el"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in `text` with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with null and duplicate IDs; null, empty, blank, duplicate and long texts; and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, generate_text(4, 60)),
        (4, generate_text(4, 60)),
        (4, generate_text(5, 60)),
        (None, generate_text(6, 60)),
        (None, None),
        (7, generate_text(7, 60_000)),
        (8, "x" * 100_000),
        (9, "😀 e\u0301 \x00 a\u00a0b İΣ \u2028 中文"),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
