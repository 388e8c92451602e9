"""Small invented documents for the corpus tests, with odd rows among them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Sentences of made-up words."""
    draw = random.Random(seed)
    parts = [f"w{draw.randrange(vocabulary)}{'abcdefg'[draw.randrange(7)]}" for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(parts)) + "."


def documents() -> list[tuple]:
    """Originals, copies, near copies, shared passages, null, empty, blank and very long texts."""
    shared = prose(900, 40)
    texts = [prose(i, 60 + 5 * i) for i in range(12)]
    texts += [texts[0], texts[0], texts[1] + " tail", "lead " + texts[2], texts[3].replace("w1", "W1", 1)]
    texts += [f"{prose(50 + i, 30)}\n{shared}\n{prose(70 + i, 20)}" for i in range(4)]
    texts += [None, "", " \t\n ", "one", "one two", "a b c", prose(99, 20_000), "x " * 3000, "日本 語 été " * 9]
    rows = [(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[4], None, None, None), (None, None, None, None, None)]
