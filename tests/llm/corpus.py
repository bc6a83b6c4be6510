"""Small test corpora. All texts, insults, addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from sparrowmill.llm.tables import SCHEMAS
from sparrowmill.sources.tables import create_literal_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLLIDING_COLUMN_NAMES = (
    "row digest rows copies size count score hash bucket shard slot kept component_id toxic overlap first document"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_random_words(
    n_words: int, seed: object, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def make_random_text(n_words: int, seed: object) -> str:
    return " ".join(make_random_words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    words = text.split()
    for pos, word in zip(
        random.Random(str(seed)).sample(range(len(words)), n_edits),
        make_random_words(n_edits, (seed, 0)),
    ):
        words[pos] = word
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", "web", 0),
    (9003, " \t\n\x0b\x0c\r", "en", None, 6),
    (9004, "Solo", None, "web", 4),
    (9005, make_random_text(30_000, "long"), "en", "books", None),
    (9006, "x" * 200_000, "en", "books", 200_000),
    (9007, "Ünï 😀 漢字\u00a0glued a\x00 a É é", "xx", "😀", 24),
    (9008, make_random_text(40, "twice"), "en", "web", 1),
    (9008, make_random_text(40, "twice"), "en", "web", 1),
    (9009, make_random_text(40, "one id"), "en", "web", 1),
    (9009, make_random_text(40, "two texts"), "en", "web", 1),
    (None, make_random_text(40, "no id"), "en", "web", 1),
    (None, None, None, None, None),
]


def make_document_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["documents"])


def add_colliding_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in [*COLLIDING_COLUMN_NAMES, "a.b"]]
    )


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
