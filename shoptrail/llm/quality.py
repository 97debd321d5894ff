"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.llm.expressions import (
    let,
    find_all_matches,
    null_to_empty,
    with_struct_fields,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have not or
    der die das und zu den von mit ist nicht ein eine sich auf für dem des im als auch
    le la les de et un une du en est que qui dans pour pas sur au par avec ce
    el los las y del con por para una no se lo al es su como
    """.split())


@dataclass(frozen=True)
class Rule:
    """A measure, or its ratio to another, must lie within bounds. The bounds themselves pass."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, measures: Column) -> Column:
        """False where the ratio has no value, so that only the length rule rejects empty texts."""
        value = measures[self.measure]
        if self.per:
            value = try_divide(value, measures[self.per])
        outside = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(outside, lit(False))


PROSE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("non_letters", "n_non_letters", per="word_chars", at_most=0.4),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the measures of each whole ``text``, the names of its ``broken_rules``, and ``kept``.

    Rows are judged one by one, without a shuffle, so repeated rows stay and an empty table gives
    an empty one. A null text counts as empty: all its measures are 0. Other columns pass through,
    null or not, unless they have the name of an added column, which replaces them.
    """

    def judged(measures: Column) -> Column:
        names = [when(rule.broken(measures), rule.name) for rule in rules]
        return let(
            array_compact(array(*names).cast("array<string>")),
            lambda broken: measures.withField("broken_rules", broken).withField(
                "kept", size(broken) == 0
            ),
        )

    return with_struct_fields(
        docs, let(text_measures(null_to_empty("text"), stop_words), judged)
    )


def text_measures(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of the counts that rules can refer to. Only lines with a word count as lines."""

    def count(items: Column, condition) -> Column:
        return size(F.filter(items, condition))

    def measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": count(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return struct(
            *(number.cast("long").alias(name) for name, number in counts.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        find_all_matches(text, WORD_PATTERN),
        lambda words: let(worded_lines, lambda lines: measures(words, lines)),
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice. Sorting pairs equal windows."""

    def window(at: Column) -> Column:
        phrase = concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return struct(phrase.alias("phrase"), at.alias("at"))

    def covered(ordered: Column) -> Column:
        def has_twin(own: Column, rank: Column) -> Column:
            before, after = (get(ordered, rank + step)["phrase"] for step in (-1, 1))
            return (own["phrase"] == before) | (own["phrase"] == after)

        repeated = F.filter(ordered, has_twin)
        places = transform(repeated, lambda own: sequence(own["at"], own["at"] + 2))
        return size(array_distinct(flatten(places)))

    windows = transform(sequence(lit(0), size(words) - 3), window)
    return when(size(words) > 3, let(sort_array(windows), covered)).otherwise(0)
