"""PII detection and masking using built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator checks them, and context words adjust their score.
All patterns run in linear time without recursion, regardless of text or digit run length.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from loanlens.functions.aggregates import alias_with_prefix
from loanlens.llm.expressions import let, prefix_scan

MIN_SCORE = 50  # scores range from 0 to 100
CONTEXT_CHARS = 40
CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20
# Context words that suggest a match is not PII.
NEGATIVE_CONTEXT_WORDS = "version|build|serial|order|invoice|isbn|sku|checksum|commit"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SCORED_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: int>>"


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, with spaces removed, has a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(candidate: Column) -> Column:
    return let(
        _extract_digits(candidate), lambda d: length(d).between(13, 19) & passes_luhn(d)
    )


def _is_iban(candidate: Column) -> Column:
    compact = replace(candidate, lit(" "))
    return length(compact).between(15, 34) & passes_mod_97(compact)


def _match_prefixes(match: Column) -> Column:
    """Return the match and its space-delimited prefixes, in case it captured trailing words."""
    word_counts = sequence(size(split(match, " ")), lit(1))
    return transform(
        word_counts, lambda n: array_join(F.slice(split(match, " "), 1, n), " ")
    )


def _is_ip(candidate: Column) -> Column:
    return forall(split(candidate, r"\."), lambda octet: octet.cast("double") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Matches of ``pattern`` are leftmost and non-overlapping. A match that fails the ``confirm``
    validator is dropped, unless one of the shorter candidates from ``readings`` passes. ``needs``
    is a prefilter: texts that do not contain this character class are skipped.
    """

    kind: str
    pattern: str
    score: int
    context_words: str
    confirm: Callable[[Column], Column] = lambda candidate: lit(True)
    needs: str = "[0-9]"
    readings: Callable[[Column], Column] = array


_PHONE_CONTEXT_WORDS = "phone|tel|telefon|téléphone|teléfono|mobile|call|fax"

# Valid spans with a base score of 70+ are reported in any context; below 50 needs a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        "mail|email|contact|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 70, "ip|host|server|client", _is_ip
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        80,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        70,
        _PHONE_CONTEXT_WORDS,
        lambda candidate: length(_extract_digits(candidate)).between(9, 15),
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        80,
        "iban|account|konto|compte|cuenta",
        _is_iban,
        readings=_match_prefixes,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        40,
        "ssn|social security",
        lambda candidate: ~candidate.rlike("^(000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(]|[0-9][\x20.-])"
        r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        40,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+=*+",
        40,
        "token|secret|password|passwd|key|apikey|bearer",
        lambda candidate: candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]"),
    ),
)


def _encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32 so substrings can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    byte_slice = substr(utf32_text, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def _compute_confidence(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    bonus = CONTEXT_BONUS * contains_any(recognizer.context_words)
    return least(
        recognizer.score
        + bonus
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS),
        lit(100),
    )


def _score_span(
    utf32_text: Column, span: Column, recognizers: Sequence[Recognizer]
) -> Column:
    """Add a ``score`` based on the text on both sides of the span, including any other spans."""

    def score_by_kind(context: Column) -> Column:
        scores = [
            when(span["kind"] == rec.kind, _compute_confidence(rec, context))
            for rec in recognizers
        ]
        return coalesce(*scores)

    before = _substring_utf32(
        utf32_text, greatest(span["start"] - CONTEXT_CHARS, lit(0)), span["start"]
    )
    after = _substring_utf32(utf32_text, span["end"], span["end"] + CONTEXT_CHARS)
    return span.withField("score", let(concat_ws(" ", before, after), score_by_kind))


def _spans_or_empty(
    condition: Column, spans: Column, schema: str = _SPANS_SCHEMA
) -> Column:
    return when(condition, spans).otherwise(array().cast(schema))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find valid spans. Spark returns no match offsets, so sum the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def first_valid_span(end: Column, index: Column) -> Column:
            kind = lit(recognizer.kind)
            start = end - length(matches[index])

            def to_span(candidate: Column) -> Column:
                return struct(
                    *alias_with_prefix(
                        kind=kind, start=start, end=start + length(candidate)
                    )
                )

            valid_candidates = F.filter(
                recognizer.readings(matches[index]), recognizer.confirm
            )
            return get(transform(valid_candidates, to_span), 0)

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return array_compact(
            transform(prefix_scan(segment_lengths, operator.add), first_valid_span)
        )

    def locate_if_nonempty(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return _spans_or_empty(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_nonempty)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``), in recognizer then start order.

    Offsets are 0-based code point positions, with an exclusive end. Spans of different kinds may
    overlap. A null or empty text yields an empty array.
    """

    def score_if_nonempty(spans: Column) -> Column:
        def score_all(utf32_text: Column) -> Column:
            return transform(
                spans, lambda span: _score_span(utf32_text, span, recognizers)
            )

        return _spans_or_empty(
            size(spans) > 0, let(_encode_utf32(text), score_all), _SCORED_SPANS_SCHEMA
        )

    span_arrays = [
        _spans_or_empty(
            text.rlike(prefilter), concat(*[_find_spans(text, rec) for rec in group])
        )
        for prefilter, group in groupby(recognizers, operator.attrgetter("needs"))
    ]
    return F.filter(
        let(concat(*span_arrays), score_if_nonempty),
        lambda span: span["score"] >= min_score,
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = _substring_utf32(utf32_text, max_ends[index], span["start"])
            return when(span["start"] >= max_ends[index], concat(prefix, placeholder))

        suffix = _substring_utf32(utf32_text, array_max(max_ends), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def mask_if_nonempty(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so substrings can be sliced without scanning from the start.
        inputs = struct(
            _encode_utf32(text).alias("wide"),
            prefix_scan(array_prepend(sorted_spans["end"], 0), greatest).alias(
                "covered"
            ),
        )
        masked = let(
            inputs,
            lambda args: replace_spans(args["wide"], sorted_spans, args["covered"]),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return struct(*[span[name].alias(name) for name in ("start", "end", "kind")])

    return let(sort_array(transform(spans, to_sort_key)), mask_if_nonempty)


def detect_pii(docs: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row."""
    return docs.select(
        "doc_id", detect_pii_spans(col("text"), min_score=min_score).alias("spans")
    )


def mask_pii(docs: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Mask PII in the ``text`` column, preserving all rows, columns and nulls."""
    text = col("text")
    return docs.withColumn(
        "text", mask_spans(text, detect_pii_spans(text, min_score=min_score))
    )
