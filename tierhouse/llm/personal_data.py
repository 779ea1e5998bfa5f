"""Detect and mask personal data (PII) with built-in Spark string functions, in one pass and without a shuffle.

A regular expression finds candidate spans, a validator (a checksum where the format has one) confirms them,
and context words raise or lower their score. The patterns are possessive and match only from the
start of a character run, which avoids quadratic time and stack overflows on very long texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.frames import (
    evaluate_once,
    pack_columns,
    prefix_scan,
    unpack_columns,
)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double,is_base:boolean>>"

# Size of the context window on each side of a span, and the score adjustment when it contains a context word.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.35

# Context words indicating that a number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "isbn",
    "sku",
    "serial",
    "invoice",
    "order",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII format. Valid base-format matches are always kept; others must reach `min_score`.

    `hint` is a cheap prefilter pattern that every match contains. Texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    is_base: bool = False
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    terms = F.transform(
        _split_characters(digits),
        lambda digit, index: weight_fn(digit.cast("int"), index),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _always_valid(_value: Column) -> Column:
    return F.lit(True)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    has_valid_checksum = (
        _weighted_digit_sum(F.reverse(_extract_digits(value)), apply_luhn_weight) % 10
        == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), has_valid_checksum
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10 to 35, the remainder must be 1.
    """
    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    numbers = F.transform(
        _split_characters(rotated),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def _is_routing_number(value: Column) -> Column:
    return (
        _weighted_digit_sum(
            value, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
        )
        % 10
        == 0
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_WORDS = ("iban", "routing", "aba", "bank", "account", "konto", "compte", "cuenta")
_MAILBOX = "[A-Za-z0-9._%+-]"

_FORMAT_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        ("email", "mail", "contact"),
        is_base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        ("ip", "host", "address"),
        is_base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        0.7,
        _CARD_WORDS,
        is_base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        0.6,
        _PHONE_WORDS,
        is_base=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.9,
        _BANK_WORDS,
    ),
    # The base patterns also consume a trailing number and then fail validation. These two match only standard layouts.
    Recognizer(
        "plain_card",
        r"(?<![0-9A-Za-z])(?:[2-6][0-9]{14,15}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        _is_card_number,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "area_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _always_valid,
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9A-Za-z])(?:0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![0-9A-Za-z])",
        _is_phone_number,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.3,
        ("ssn", "social security"),
    ),
    Recognizer("routing", r"\b[0-9]{9}\b", _is_routing_number, 0.3, _BANK_WORDS),
)

# Each of these formats needs a digit or an at sign, and most texts have neither.
RECOGNIZERS = tuple(
    replace(recognizer, hint="[0-9@]") for recognizer in _FORMAT_RECOGNIZERS
)


def find_personal_data(
    docs: DataFrame,
    *,
    text: str = "text",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end`, `score` and `is_base` of each match, ordered by start.

    Positions are 0-based code point offsets, and the end is exclusive. Matches for each format are leftmost
    and non-overlapping, and a match that fails validation is dropped without a retry. Spans of
    different kinds may overlap, but a non-base span is dropped if it is nested in another span.

    Rows are independent, so duplicates and nulls in other columns pass through. A null or empty text has
    no spans, long texts are searched in full, and an existing `spans` column is replaced.
    """
    return unpack_columns(
        pack_columns(docs, spans=_detect_spans(column(text), min_score, recognizers)),
        spans=F.col("spans"),
    )


def mask_personal_data(
    docs: DataFrame,
    *,
    text: str = "text",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders like `[EMAIL]`, keeping all rows and columns.

    Overlapping spans merge into one placeholder, named after the first. Nulls and texts without matches are unchanged.
    """
    detected_spans = _detect_spans(column(text), min_score, recognizers)
    masked = evaluate_once(
        detected_spans,
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(column(text), spans)
        ).otherwise(column(text)),
    )
    return docs.withColumn(text, masked)


def _detect_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    empty_spans = F.array().cast(SPAN_TYPE)

    def find_matches_for_hint(hint: str) -> Column:
        matches = [
            _find_valid_matches(text, recognizer)
            for recognizer in recognizers
            if recognizer.hint == hint
        ]
        return F.when(text.rlike(hint), F.concat(*matches)).otherwise(empty_spans)

    candidates = F.concat(
        *map(
            find_matches_for_hint,
            dict.fromkeys(recognizer.hint for recognizer in recognizers),
        )
    )
    accepted = F.array_sort(
        F.filter(candidates, lambda span: span.is_base | (span.score >= min_score)),
        _compare_spans,
    )
    return evaluate_once(
        accepted,
        lambda spans: F.when(F.size(spans) > 0, _drop_nested_spans(spans)).otherwise(
            empty_spans
        ),
    )


def _find_valid_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each match that passes validation.

    Spark does not return match positions, so they are derived from the lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_CHARS))
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[index] - F.length(value)).alias("start"),
                ends[index].alias("end"),
                _score_match(recognizer, F.concat_ws(" ", before, after)).alias(
                    "score"
                ),
                F.lit(recognizer.is_base).alias("is_base"),
            )
            return F.when(recognizer.is_valid(value), fields)

        return F.filter(F.transform(values, build_span), lambda span: span.isNotNull())

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return evaluate_once(
            prefix_scan(segment_lengths, add),
            lambda ends: build_spans(values, gaps, ends),
        )

    def matches_to_spans(values: Column) -> Column:
        spans = evaluate_once(
            F.split(text, recognizer.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(SPAN_TYPE))

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")

    score = recognizer.score + CONTEXT_SCORE * (
        contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)


def _compare_spans(one: Column, other: Column) -> Column:
    return (
        F.when(one.start != other.start, one.start - other.start)
        .when(one.end != other.end, other.end - one.end)
        .otherwise(other.is_base.cast("int") - one.is_base.cast("int"))
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _drop_nested_spans(spans: Column) -> Column:
    return evaluate_once(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda span, index: span.is_base | (span.end > max_ends[index])
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as fixed-width UTF-32 for constant-time indexing."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text.
            with_bom = F.concat(
                F.unhex(F.lit("0000FEFF")),
                F.substr(utf32, start * 4 + 1, (end - start) * 4),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[index], span.start),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )
            return F.when(span.start >= max_ends[index], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: evaluate_once(
            _running_max_end(spans), lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
