"""Small document tables for the tests of the text jobs.  All text is made up for the tests."""

from __future__ import annotations

import os
import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "hash string, digest long, slice string, at string, first int, start string, ids string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows: list[tuple[int | None, str | None]]):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", "made-up", None if t is None else len(t), "h", 7, "s", "a", 3, "b", "c") for i, t in rows],
        SCHEMA)


def prose(seed: int, words: int, capitals: bool = True) -> str:
    """Invented sentences, the same for the same seed."""
    rng = random.Random(seed)
    out, start = [], capitals
    for _ in range(words):
        word = "".join(rng.choice(("an", "re", "tion", "é", "st", "ou", "th", "ler")) for _ in range(rng.randint(1, 4)))
        if start:
            word = word.capitalize()
        start = capitals and rng.random() < 0.12
        out.append(word + ("." if start else ""))
    return " ".join(out)


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A" * 30_000, "字" * 5_000, "no\u00a0break\u2003wide\tTab\r\nreturn",
    "İstanbul Straße ﬁne e\u0301te\u0301 NFD", "<|endoftext|> and <|startoftext|> ~ ~~ a~b",
    "don't I'll we've 'tis 3.14 1,000 x=y;z==w", "🙂👩‍👩‍👧 emoji \u200b zero \ufeff width", "tail space  ",
    "\x00nul \x1f unit", "a  b   c\n\n\nd", "word." * 3_000, "e" * 2_000 + " " + "f" * 2_000,
]
