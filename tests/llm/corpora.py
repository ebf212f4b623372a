"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Possible input column names that collide with the operators' internal columns or need escaping.
CLASHING_COLUMNS = (
    "doc_key",
    "text_key",
    "_key",
    "_found",
    "_salt",
    "row",
    "count",
    "data",
    "size",
    "KEPT",
    "a.`b",
)
# Text fragments that affect where a byte-level tokenizer splits its input.
TOKENIZER_EDGE_CASES = (
    *(" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\0"),
    *(
        "'",
        "'s",
        "'l",
        "l",
        "'re",
        "'ve",
        ".",
        ",",
        "...",
        "7",
        "2024",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
    *("the", "a", "aaaa", "ing", "Tokenization", "é", "ção", "日本", "🎉", "\u0301"),
)


def prose(seed: int, words: int = 80) -> str:
    """Generate prose-like text. Texts generated from different seeds share no long passages."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            rng.choices(
                ["ka", "lo", "mi", "ne", "ru", "sta", "ter", "vé", "win", "zo"], k=3
            )
        )

    return " ".join(generate_word() for _ in range(words))


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    """Randomly replace, insert or delete words in ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_random_texts(
    fragments: Iterable[str], num_texts: int, max_fragments: int, seed: int = 1
) -> list[str]:
    """Generate texts by concatenating randomly sampled fragments."""
    rng, fragments = Random(seed), list(fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(num_texts)
    ]


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame from ``rows``, with ``CLASHING_COLUMNS`` added."""
    df = make_df(spark, schema, rows).coalesce(3)
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def rows_match(actual: Iterable, expected: Iterable) -> bool:
    """Return whether two collections contain the same rows, ignoring row order and list/tuple differences."""

    def normalize(value):
        return (
            [normalize(element) for element in value]
            if isinstance(value, list | tuple)
            else value
        )

    return sorted(map(repr, map(normalize, actual))) == sorted(
        map(repr, map(normalize, expected))
    )


def generate_quoted_near_duplicates() -> list[str]:
    """Generate 50 near-duplicates of an article, 100 of a boilerplate passage, and a longer text containing both."""
    article, boilerplate, unique_text = (
        " ".join(f"{prefix}{i}" for i in range(length))
        for prefix, length in (("article", 100), ("boilerplate", 750), ("own", 150))
    )
    near_duplicates = [
        f"{text} ending{i}"
        for i, text in enumerate([article] * 50 + [boilerplate] * 100)
    ]
    return [*near_duplicates, f"{unique_text} {article} {boilerplate}"]
