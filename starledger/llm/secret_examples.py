"""Synthetic training examples for the secret tagger.

Real credentials must not be stored as training data. Instead, random strings in credential formats
are injected into corpus passages, along with benign lookalikes as hard negatives.
"""

import random
import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from starledger.llm.secret_features import (
    BENIGN_KEYWORDS,
    LINKING_WORDS,
    SECRET_KEYWORDS,
    SECRET_PREFIXES,
)

BASE62 = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
CONTEXT_WORDS = 8


class Example(NamedTuple):
    """A text and the (start, end) span of each secret in it."""

    text: str
    spans: list[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate short examples from secret-free passages, injecting a secret into about 40%."""
    rng = random.Random(seed)
    words = " ".join(passages).split() or BENIGN_KEYWORDS

    def sample_context(is_config: bool) -> str:
        start = rng.randrange(len(words))
        window = words[start : start + rng.randint(0, CONTEXT_WORDS)]
        return (
            "\n".join(map("=".join, zip(window[::2], window[1::2])))
            if is_config
            else " ".join(window)
        )

    examples = []
    for _ in range(count):
        is_config, is_secret = rng.random() < 0.2, rng.random() < 0.4
        prefix, secret, suffix = (
            _generate_secret(rng)
            if is_secret
            else (_generate_hard_negative(rng, words), "", "")
        )
        left_context = f"{sample_context(is_config)} {prefix}"
        spans = (
            [(len(left_context), len(left_context) + len(secret))] if is_secret else []
        )
        examples.append(
            Example(
                f"{left_context}{secret}{suffix} {sample_context(is_config)}", spans
            )
        )
    return examples


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Generate a synthetic secret and its surrounding text as (prefix, secret, suffix)."""

    def random_base62(min_length: int = 20, max_length: int = 48) -> str:
        return _random_string(rng, BASE62, min_length, max_length)

    infix = rng.choice([[], [], ["live"], [_random_string(rng, string.digits, 10, 13)]])
    standalone_secrets = [
        rng.choice("_-").join([rng.choice(SECRET_PREFIXES), *infix, random_base62()]),
        f"eyJ{random_base62()}.eyJ{random_base62()}.{random_base62()}",
        rng.choice("+/").join(
            [random_base62(4, 24), random_base62(), random_base62(2, 24)]
        ),
        random_base62(32, 64),
    ]
    if rng.random() < 0.35:
        return "", rng.choice(standalone_secrets), rng.choice(["", ".", ","])
    password = _random_string(rng, string.ascii_lowercase, 4, 9) + _random_string(
        rng, string.digits, 1, 4
    )
    contextual_secrets = [
        password,
        password.title(),
        random_base62(8, 24),
        _random_string(rng, HEX, 16, 64),
    ]
    quote = rng.choice(["", "", '"', "'"])
    keyword = rng.choice(["", "", "db_", "access_", "private-"]) + rng.choice(
        SECRET_KEYWORDS
    )
    separator = rng.choice(
        ["=", " = ", ": ", f"{quote}: ", " => ", " ", f" {rng.choice(LINKING_WORDS)} "]
    )
    return (
        keyword + separator + quote,
        rng.choice(contextual_secrets + standalone_secrets),
        quote + rng.choice(["", ".", ","]),
    )


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    def random_digits(min_length: int, max_length: int) -> str:
        return _random_string(rng, string.digits, min_length, max_length)

    tokens = [
        "".join(filter(str.isalpha, word)).lower() for word in rng.choices(words, k=4)
    ]
    label = rng.choice(BENIGN_KEYWORDS) + rng.choice([" ", "=", ": "])
    keyword = rng.choice(SECRET_KEYWORDS + SECRET_PREFIXES)
    return rng.choice(
        [
            rng.choice([label, ""]) + str(uuid.UUID(int=rng.getrandbits(128))),
            label + _random_string(rng, HEX, 7, 20),
            label + _random_string(rng, BASE62, 6, 16),
            f"{tokens[0]}.{random_digits(1, 3)}@mail{random_digits(1, 1)}.example.com",
            f"https://{tokens[0]}.example.org/{tokens[1]}/{random_digits(2, 6)}?page={random_digits(1, 2)}",
            f"+1 ({random_digits(3, 3)}) {random_digits(3, 3)}-{random_digits(4, 4)}",
            rng.choice(".-:/").join(
                random_digits(1, 4) for _ in range(rng.randint(2, 4))
            ),
            random_digits(4, 20),
            tokens[0] + random_digits(1, 4),
            tokens[0] + "".join(map(str.title, tokens[1:])),
            "_".join(tokens).upper(),
            f'{tokens[0]} = "{tokens[1]}"',
            f"{keyword} {rng.choice(LINKING_WORDS)} {tokens[0]}",
            f"{keyword}{rng.choice(['', '.', ','])} {rng.choice([tokens[0], tokens[0].title()])}",
        ]
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
