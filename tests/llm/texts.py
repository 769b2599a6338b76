"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "  two  spaces\tand\r\nbreaks \n",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "Ünï é́ ́x ﬁne Ａ İstanbul ΟΔΟΣ Straße 日本語のテキスト 🙂🙂 \U0010fffd",
    "no break line\x85next\x1cfile \x00 nul ▁mark ▁ ▁▁",
    "it's 12,345.67 isn't -- (really)!?",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo be du fa gi"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, count: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), count):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def corpus(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def collect_sorted_by_id(df) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()
