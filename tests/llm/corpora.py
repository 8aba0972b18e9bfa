"""Small synthetic corpora and edge-case inputs that every operator must handle."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no break and\x1cother \x00 spaces\x85",
    "İstanbul ǅ ß 漢字 🙂 é",
    "x" * 70_000,
    " " * 70_000 + "late",
    "<|endoftext|> inside",
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "start",
    "length",
    "offset",
    "sequence_id",
    "node",
    "other",
    "group",
    "digest",
    "row",
    "content",
    "places",
    "chunk",
    "training",
    "spans",
    "counts",
    "found",
    "n_tokens",
    "item_id",
    "held_out",
    "label",
    "size",
    "draw",
    "copy",
    "_shard",
    "_id",
    "with space",
    "with.dot",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 500
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_syllable_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate text from random words of one to three syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_labeled_corpus(num_docs: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels. Every fourth document is toxic, with two synthetic insults."""
    rng, rows = random.Random(num_docs), []
    for doc_id in range(num_docs):
        words = generate_syllable_text(
            rng, rng.choice([3, 60, 150]) if doc_id > 2 else 100
        ).split()
        for insult in ("grumblewort", "snargfuzzle") * (doc_id % 4 == 0):
            words.insert(rng.randrange(len(words) + 1), insult)
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(num_docs)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (u, v) for u, v in edges if components[u] != components[v]
    ]:
        for u, v in unmerged_edges:
            components[u] = components[v] = min(components[u], components[v])
    return components


def run_sql_on_documents(documents: pa.Table, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        return conn.register("documents", documents).sql(sql).to_arrow_table()
