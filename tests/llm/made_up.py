"""Invented text for the tests."""

import random

WORDS = "river stone maple winter garden lantern copper silver meadow harbour candle thunder velvet orchard pebble falcon".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of random words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(words))
