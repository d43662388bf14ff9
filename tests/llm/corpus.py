"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WHITESPACE_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded\t\tand\n\nbroken  lines here ",
    "ÉCOLE Straße İstanbul \u212a 日本語のテキスト 😀 no\xa0break\u3000wide",
    "nul\x00inside, under_score and-dash it's 3.14",
    "?!... ---",
    "same " * 40,
    "x" * 70_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row digest fingerprint keeper component_id kept score spans size copies count token position node parent "
    "order part n_words tiles target toxicity page payload original"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, pattern=ALPHANUMERIC_WORD_PATTERN):
    return pattern.findall((text or "").translate(_LOWER))


def random_text(seed, num_words, vocab_size=2000):
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    )


def collect_by_id(df, key="doc_id"):
    records = df.toArrow().to_pylist()
    assert len({record[key] for record in records}) == len(records)
    return {record[key]: record for record in records}


def brute_force_components(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in parents}
