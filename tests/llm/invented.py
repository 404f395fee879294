"""Invented text for the tests."""

from __future__ import annotations

import random

# Made up for the tests: invented words, so that no text reads like a real one.
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("n", "r", "st", "ling")]


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))
