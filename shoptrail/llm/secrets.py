"""Finding and masking secrets with built-in functions: known shapes, and strings that look random.

A string in a known encoding goes through three tests of randomness. Their joint score gives the
chance that ordinary text of that length would look as random, and a weighted Benjamini-Hochberg
step over each document's strings keeps the share of false finds low.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_prepend,
    cbrt,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    rtrim,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from shoptrail.llm.expressions import (
    let,
    find_all_matches,
    null_to_empty,
    array_cumsum,
    extract_substrings,
    array_sum,
    with_struct_fields,
)


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose match is a secret if its value, the closing ``group``, has ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
ENCODED_STRING_PATTERN = SecretPattern(
    "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
)
SECRET_KINDS = tuple(shape.kind for shape in (*KNOWN_PATTERNS, ENCODED_STRING_PATTERN))

# Each encoding's pattern, and how many digits, capitals, small letters and signs it has. The first
# that fits is taken. Plain numbers and plain words fit none.
ENCODINGS = (
    (r"(?=.*\d)(?=.*\D)([0-9a-f]+|[0-9A-F]+)", (10, 6)),
    (r"(?=.*\d)(?=.*\D)[A-Z2-7]+", (6, 26)),
    (r"(?=.*\d)(?=.*\D)([0-9a-z]+|[0-9A-Z]+)", (10, 26)),
    (r"(?=.*[a-z])(?=.+[A-Z])[0-9A-Za-z]+", (10, 26, 26)),
    (r"(?=.*[a-z])(?=.+[A-Z])([0-9A-Za-z+/]+|[0-9A-Za-z_-]+)", (10, 26, 26, 2)),
)

# A random string's joint score is about standard normal. That of names and words is about this
# many times the square root of their length.
TEXT_ORDER_PER_ROOT_CHAR = 0.7
MAX_RANDOM_SCORE = 3.5
MASK = "[SECRET]"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add the ``secrets`` of each whole ``text``: ``kind``, ``start``, ``end``, ``value_start``.

    A span covers its whole match, so that of an assignment has the name in front of the value.
    Places count code points, the end is exclusive, and spans are ordered by start and then as in
    ``KINDS``. Known shapes are always reported, and may overlap. A random-looking string is added
    unless it is just the value of a known shape.

    Rows are scanned one by one, without a shuffle, so repeated rows stay and an empty table gives
    an empty one. A null or empty text has no secrets. Other columns pass through, null or not,
    except one named ``secrets``, which is replaced.
    """
    text = null_to_empty("text")

    def with_random(known: Column) -> Column:
        random = _apply_benjamini_hochberg(
            _find_secret_spans(text, ENCODED_STRING_PATTERN), false_discovery_rate
        )
        bare = transform(known, lambda span: span.dropFields("value"))
        return _sort_spans(concat(bare, _new_spans(random, known)))

    spans = let(
        concat(*(_find_secret_spans(text, shape) for shape in KNOWN_PATTERNS)),
        with_random,
    )
    return with_struct_fields(docs, struct(spans.alias("secrets")))


def mask_secrets(
    docs: DataFrame, mask: str = MASK, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Like ``find_secrets``, but also replace each stretch of secret values with the mask.

    A text without secrets, null included, stays as it is. The spans refer to the original text.
    """
    text, spans = col("text"), col("secrets")

    def gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    # Text is free of secrets exactly between the i-th lowest end and the (i+1)-th lowest start.
    after = array_prepend(sort_array(spans["end"]), 0)
    before = array_append(sort_array(spans["value_start"]), F.length(text))
    gaps = F.filter(
        zip_with(after, before, gap), lambda free: free["start"] <= free["end"]
    )
    masked = when(
        F.size(spans) > 0, array_join(extract_substrings(text, gaps), mask)
    ).otherwise(text)
    return find_secrets(docs, false_discovery_rate).withColumn("text", masked)


def _build_span(
    shape: SecretPattern, start: Column, end: Column, value_start: Column
) -> Column:
    rank = lit(SECRET_KINDS.index(shape.kind)).alias("rank")
    return struct(
        start.alias("start"), rank, end.alias("end"), value_start.alias("value_start")
    )


def _find_secret_spans(text: Column, shape: SecretPattern) -> Column:
    """A shape's secrets with their places, from the lengths of its matches and of the gaps."""

    def span(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, shape.pattern, shape.group) if shape.group else match
        )
        start = end - F.length(match)
        value_start = end - F.length(value)
        return _build_span(shape, start, end, value_start).withField("value", value)

    def place(found: Column) -> Column:
        steps = zip_with(
            split(text, shape.pattern),
            found,
            lambda gap, match: F.length(gap) + F.length(null_to_empty(match)),
        )
        spans = zip_with(found, array_cumsum(steps), span)
        long_enough = F.filter(
            spans, lambda own: F.length(own["value"]) >= shape.min_chars
        )
        return when(F.size(found) > 0, long_enough).otherwise(array())

    return let(find_all_matches(text, shape.pattern), place)


def _new_spans(found: Column, known: Column) -> Column:
    def places(spans: Column) -> Column:
        return transform(spans, lambda own: own["value_start"] * (1 << 32) + own["end"])

    def span(place: Column) -> Column:
        start = shiftright(place, 32).cast("int")
        end = (place % (1 << 32)).cast("int")
        return _build_span(ENCODED_STRING_PATTERN, start, end, start)

    return transform(array_except(places(found), places(known)), span)


def _sort_spans(spans: Column) -> Column:
    return transform(
        sort_array(spans),
        lambda span: struct(
            lit(list(SECRET_KINDS))[span["rank"]].alias("kind"),
            *(span[place].alias(place) for place in ("start", "end", "value_start")),
        ),
    )


def _apply_benjamini_hochberg(runs: Column, rate: float) -> Column:
    """The runs that the Benjamini-Hochberg step keeps, with each weighted by its length."""

    def tested(run: Column) -> Column:
        chars = F.length(run["value"])
        chance = text_p_value(rtrim(run["value"], lit("=")))
        return struct(
            (chance / chars).alias("per_char"), chars.alias("chars"), run.alias("run")
        )

    def step_up(ranked: Column, all_chars: Column) -> Column:
        passing = transform(
            ranked,
            lambda own, at: when(
                own["per_char"] * all_chars <= rate * (at + 1), at + 1
            ),
        )
        return F.slice(ranked["run"], 1, zeroifnull(array_max(passing)))

    encoded = F.filter(transform(runs, tested), lambda own: own["per_char"].isNotNull())
    return let(
        sort_array(encoded),
        lambda ranked: let(
            array_sum(ranked["chars"]), lambda chars: step_up(ranked, chars)
        ),
    )


def text_p_value(value: Column) -> Column:
    """The p-value of a string under the hypothesis that it is ordinary text.

    It is 1 if any test rules out that the string is random, and null if it fits no encoding.
    """

    def chance(tests: Column) -> Column:
        # Runs and serial correlation both look at neighbours and go together, so they share a vote.
        joint = (
            tests["uniformity"] + (tests["runs"] + tests["serial"]) / 2
        ) / math.sqrt(2)
        extreme = greatest(
            *(F.abs(tests[name]) for name in ("uniformity", "runs", "serial"))
        )
        expected = TEXT_ORDER_PER_ROOT_CHAR * sqrt(F.length(value))
        return when(extreme > MAX_RANDOM_SCORE, 1.0).otherwise(
            _normal_cdf(joint - expected)
        )

    return let(randomness_tests(value), chance)


def randomness_tests(value: Column) -> Column:
    """Three scores that are about standard normal for a random string, and higher for order."""

    def battery(alphabet: Column, codes: Column) -> Column:
        return struct(
            _chi_squared_score(codes, alphabet).alias("uniformity"),
            _runs_test_score(value, alphabet).alias("runs"),
            _serial_correlation(codes).alias("serial"),
        )

    characters = transform(split(value, ""), lambda character: F.ascii(character))
    return let(
        _alphabet_stats(value),
        lambda alphabet: when(
            alphabet.isNotNull(),
            let(characters, lambda codes: battery(alphabet, codes)),
        ),
    )


def _alphabet_stats(value: Column) -> Column:
    """The encoding's size, and the chances that two and that three draws are of one class."""

    def described(classes: tuple[int, ...]) -> Column:
        shares = [size / sum(classes) for size in classes]
        return struct(
            lit(sum(classes)).alias("size"),
            lit(sum(share**2 for share in shares)).alias("two_alike"),
            lit(sum(share**3 for share in shares)).alias("three_alike"),
        )

    fitting = (
        when(value.rlike(f"^{form}$"), described(sizes)) for form, sizes in ENCODINGS
    )
    return coalesce(*fitting)


def _chi_squared_score(codes: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared over the alphabet, made normal by Wilson and Hilferty's cube root."""
    length = F.size(codes)
    freedom = alphabet["size"] - 1
    squares = transform(
        array_distinct(codes),
        lambda code: F.size(F.filter(codes, lambda own: own == code)) ** 2,
    )
    chi_squared = array_sum(squares) * alphabet["size"] / length - length
    variance = 2 / (9 * freedom)
    return (cbrt(chi_squared / freedom) - 1 + variance) / sqrt(variance)


def _runs_test_score(value: Column, alphabet: Column) -> Column:
    """How far the runs of digits, capitals, small letters and signs fall short of their mean."""
    steps = F.length(value) - 1
    two = alphabet["two_alike"]
    three = alphabet["three_alike"]
    runs = regexp_count(value, lit(r"[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"))
    variance = steps * two * (1 - two) + 2 * (steps - 1) * (three - two * two)
    return (1 + steps * (1 - two) - runs) / sqrt(variance)


def _serial_correlation(codes: Column) -> Column:
    """The correlation of each character with the next, the last being followed by the first."""
    length = F.size(codes)
    products = array_sum(
        transform(codes, lambda code, at: code * codes[(at + 1) % length])
    )
    squares = array_sum(transform(codes, lambda code: code * code))
    correlation = let(
        array_sum(codes) ** 2 / length,
        lambda level: (products - level) / (squares - level),
    )
    return (correlation + 1 / (length - 1)) * sqrt(length)


def _normal_cdf(score: Column) -> Column:
    """A logistic approximation that is off by under 0.0002 (Bowling and others, 2009)."""
    return let(score, lambda z: 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3)))
