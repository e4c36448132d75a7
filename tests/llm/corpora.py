"""Synthetic test documents and pure-Python reference implementations for several operators."""

import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
_SYLLABLES = "ka lo mi ne su ta ri po an el ün ço".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, n_words=120):
    """Generate text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_corrupted_text(seed, n_words=120):
    """Generate deliberately corrupted test text, using one of four patterns selected by the seed."""
    words = generate_words(seed, n_words)
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(n_words // 6)),
    ][seed % 4]


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate texts and rows."""
    return [
        (1, generate_prose(1), "a"),
        (1, generate_prose(1), "a"),
        (2, generate_prose(1), None),
        (3, None, "a"),
        (4, "", "b"),
        (5, " \t\r\n\x0b\x0c", "b"),
        (6, generate_prose(6, 200_000), "b"),
        (7, "x" * 300_000, ""),
        (8, "É é  🙂\x00 \x85end", "b"),
        (None, generate_prose(9), "a"),
        (None, None, None),
    ]


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal or output columns, or require quoting."""
    column_names = """row id key size unit group salt host block part rank place start count draw position weight copies
        score statistics kept Shard slot secrets redacted wrapper digest parity n_words n_tokens learned vector"""
    extra_columns = {
        name: F.lit(name) for name in [*column_names.split(), "a.b", "a b"]
    }
    return df.withColumns(extra_columns | {"a_map": F.create_map(F.lit(1), F.lit(2))})


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    roots = {vertex: vertex for vertex in ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
