"""Quality filtering: threshold rules and the metrics they check, compiled into a single Spark expression.

Each document is evaluated row by row with built-in functions, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from waymark.llm.corpus import let, text_or_empty, with_struct_fields

# The most common function words in each language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that it for was on with as be by at this have are from",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
}
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_shouted_words",
    "n_letterless_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_POSITION_BITS = 32


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``QUALITY_METRICS``, or on its ratio to the metric ``per``.

    The rule is skipped when the denominator is zero.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def __post_init__(self):
        if unknown := {self.measure, self.per} - {*QUALITY_METRICS, None}:
            raise ValueError(
                f"Rule {self.name} tests {unknown.pop()}; the measures are {', '.join(QUALITY_METRICS)}"
            )

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a struct of ``QUALITY_METRICS`` violates the bounds. The result is never null."""
        value = try_divide(
            metrics[self.measure], metrics[self.per] if self.per else lit(1)
        )
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)
DEFAULT_RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.03),
    Rule("shouting", "n_shouted_words", "n_words", high=0.4),
    Rule("few_letters", "n_letterless_words", "n_words", high=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullets", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipses", "n_ellipsis_lines", "n_lines", high=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's ``QUALITY_METRICS``, ``base_failed``, ``kept`` and the names of its ``failed_rules``.

    ``base_failed`` is true if any of ``BASE_RULES`` fails; ``kept`` is true if those and ``rules`` all pass.
    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by trigrams that occur more than once in the text.
    ``stop_words`` defaults to those of all languages in ``STOP_WORDS``.

    Null or empty text scores zero on every metric and fails as too short. Duplicate rows are preserved and get the
    same result.
    """
    return with_struct_fields(docs, _build_quality_result(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input schema unchanged."""
    return docs.filter(_build_quality_result(rules, stop_words)["kept"])


def _build_quality_result(
    rules: Sequence[Rule], stop_words: Sequence[str] | None
) -> Column:
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()

    def evaluate_rules(metrics: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
            return array_compact(
                array(*(when(rule.is_broken(metrics), rule.name) for rule in rule_set))
            )

        failed_rules = get_failed_rules([*BASE_RULES, *rules])
        return struct(
            *(metrics[name].cast("bigint").alias(name) for name in QUALITY_METRICS),
            (size(get_failed_rules(BASE_RULES)) > 0).alias("base_failed"),
            (size(failed_rules) == 0).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    text = text_or_empty()
    words = regexp_extract_all(text, lit(f"[^{_SPACE}]++"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    tokenized = struct(words.alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda doc: _compute_metrics(text, doc.words, doc.lines, stop_words),
        ),
        evaluate_rules,
    )


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_if(values: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, condition))

    def count_matching_words(pattern: str) -> Column:
        # Most words start with a lowercase letter and cannot match either pattern, so skip the regex for them.
        return count_if(
            words, lambda word: ((word < "a") | (word >= "{")) & word.rlike(pattern)
        )

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": count_if(words, lambda word: word.isin(stop_word_variants)),
        "n_shouted_words": count_matching_words(r"^\P{L}*+\p{Lu}{2}\P{Ll}*+\z"),
        "n_letterless_words": count_matching_words(r"^\P{L}++\z"),
        "n_lines": size(lines),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s")),
        "n_ellipsis_lines": count_if(
            lines, lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…")
        ),
    }
    return struct(*(metrics[name].alias(name) for name in QUALITY_METRICS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, in O(n log n) time for n words.

    Each trigram is packed into an integer with its hash in the high bits and its position in the low bits. Sorting
    these makes candidate duplicates adjacent, and only the candidates are then compared by their words.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_trigram(pos: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(pos)).cast("bigint"), _POSITION_BITS) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, index: least(lit(3), pos - get(starts, index - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _find_duplicates_by_key(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeats = _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram.phrase
    )
    return when(
        size(words) > 3, let(sort_array(repeats.at), count_covered_words)
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Values must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def keys_match(value: Column, index: Column) -> Column:
            return key(value) == key(get(sorted_values, index))

        return F.filter(
            sorted_values,
            lambda value, index: keys_match(value, index - 1)
            | keys_match(value, index + 1),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
