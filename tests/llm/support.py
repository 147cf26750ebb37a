"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

import random

from playledger.sources.readers import inline_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "n_rows",
        "size",
        "pool",
        "pattern",
        "draw",
        "plan",
        "serves",
        "fingerprint",
        "group",
    ),
    *(
        "surplus",
        "rejection",
        "verdict",
        "host",
        "kept",
        "spans",
        "Score",
        "label",
        "rank",
        "unit",
    ),
    *("priority", "message", "json", "dotted.name"),
)


def generate_text(seed, num_words=60):
    """Generate random sentences that share no word sequences with those of another seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (" ".join(tokens[i : i + 12]) for i in range(0, num_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    padded = [(*row, "site")[:3] for row in rows]
    return inline_table(
        spark, [(i, t, "en", s, len(t or "")) for i, t, s in padded], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and ids."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, generate_text(4, 30_000), "b"),
        (5, generate_text(5), "b"),
        (5, generate_text(5), "b"),
        (5, generate_text(6), "b"),
        (None, generate_text(7), "a"),
        (None, "x" * 50_000, None),
        (8, "Ünï cödé 𝒳 🙂 " + generate_text(8), "c"),
    ]


def add_conflicting_columns(df):
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def records(df):
    return df.toArrow().to_pylist()
