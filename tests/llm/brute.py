"""Small corpora made up for these tests, and the plain word rule they are checked with."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows, schema="doc_id LONG, text STRING"):
    return spark.createDataFrame(rows, schema)


def random_texts(seed: int, n: int, words: int = 60, vocabulary: int = 400) -> list[str]:
    """Invented prose with odd white space; some texts share passages."""
    rng = random.Random(seed)
    pool = ["".join(rng.choice("aeioulnrstéß") for _ in range(rng.randint(1, 9))) for _ in range(vocabulary)]
    passage = [rng.choice(pool) for _ in range(words)]
    texts = []
    for i in range(n):
        own = [rng.choice(pool) for _ in range(rng.randint(0, 3 * words))]
        if i % 3 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage[rng.randint(0, 9) :]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t", "  "]) for w in own))
    return texts


#: Null, empty, blank, repeated, one-word, accented and long texts.
ODD_TEXTS = [None, "", " \n\t ", "a", "a", "été über", "x" * 5000, "la " * 3000, "\x00 \x85   b"]
