"""Synthetic text generators for tests."""

import random


def random_words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(n)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))
