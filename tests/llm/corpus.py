"""Small test corpora. All texts are synthetic."""

import random
import re

import numpy as np

SCHEMA = "doc_id long, text string"


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate synthetic text that is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Null, empty, blank and very long texts; a duplicate row; one ID shared by two texts; null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "It's 2 words,  naïve café 日本語 🙂\x00\x1c İ é <|endoftext|>\n\n  end  "),
    (5, generate_text(5, 30_000)),
    (6, "a" * 5_001),
    (7, "the same row twice"),
    (7, "the same row twice"),
    (8, "one id"),
    (8, "for two different texts"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only ASCII letters."""
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
