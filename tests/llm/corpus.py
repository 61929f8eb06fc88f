"""Small test corpora. All texts, insults, addresses and malformed inputs here and in the tests are synthetic."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.building import frame

_SYLLABLES = [
    "ba",
    "do",
    "fen",
    "gi",
    "ka",
    "lor",
    "mu",
    "nes",
    "o",
    "pi",
    "ra",
    "sul",
    "te",
    "vé",
    "wy",
    "zan",
]
VOCABULARY = [
    a + b + c
    for a in _SYLLABLES
    for b in ["", *_SYLLABLES]
    for c in ["", *_SYLLABLES[:6]]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two\tWORDS\n",
    "no\u00a0break\u3000wide \x1c\x85 spaces\u2028here",
    "e\u0301 É İstanbul ΟΔΟΣ ǅ ß 漢字かな。 👩‍👩‍👧 \0 nul\0inside",
    "it's we'RE they've i'm he'll she'd 'r 'very ''s #'s 'l' don’t",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338 12,345.6² ½",
    "x" * 5000,
    "la " * 3000,
]


def random_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    while num_words > 0:
        sentence = rng.choices(VOCABULARY, k=min(num_words, rng.randint(6, 14)))
        parts += [" ".join(sentence).capitalize() + ".", rng.choice("  \n")]
        num_words -= len(sentence)
    return "".join(parts[:-1])


def replace_words(text: str, positions: Iterable[int], prefix: str = "new") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id BIGINT, text STRING", list(rows)).coalesce(3)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: Iterable[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components with a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
