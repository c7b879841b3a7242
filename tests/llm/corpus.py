"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from forecourt.session import create_small_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka to mi ra su ne ho".split(),
    "bb": "öch zun bär gel üst pfe".split(),
    "cc": "qué ñol ciá dri llu jo".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rows size score count keep_id kept fingerprint shard _salt _salts held_out component_id"
    " document coin copy copies weight rate passes leaks paragraph words mentions"
).split()


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word insertions, deletions or substitutions to `text`."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + num_removed] = [
            f"x{rng.random()}".replace(".", "")
        ] * num_added
    return " ".join(words)


def with_conflicting_columns(df):
    """Add columns whose names collide with those created by the operators."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_documents(spark, rows, partitions=3):
    """Build a documents DataFrame from texts (auto-numbered) or tuples, padding with nulls."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_small_df(spark, padded, DOCUMENTS_DDL).repartition(partitions)
    )


def make_edge_case_texts(rng: random.Random) -> list:
    """Return null, empty and blank texts, special characters, and a very long word and text."""
    short_texts = [
        None,
        "",
        " \t\n",
        "a",
        "\x00",
        "É É \U0001f600",
        "One Two\x0bthree",
        "12 345",
    ]
    return [*short_texts, "z" * 30_000, prose(rng, 30_000)]
