"""Texts made up for these tests, odd ones among them."""

import random

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n \n\n",
    "one",
    "The same. The same. The same.",
    "a   b \n c  ",
    "\x00 \x1c x",
    "Σίσυφος İstanbul é e\u0301",
    "日本語 テスト 🙂👩‍👩‍👧",
    "<|endoftext|> text<|endoftext|>",
    "x" * 5000,
    "ab " * 5000,
]


def sentences(count: int, seed: int) -> list[str]:
    """Sentences of random words."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8)))
    return [" ".join(word() for _ in range(draw.randint(5, 12))).capitalize() + "." for _ in range(count)]
