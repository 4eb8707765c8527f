"""Spark SQL expressions for PII candidate generation and feature extraction.

The patterns use possessive quantifiers and only start matching at the beginning of a character run. They match the
same text as the naive patterns, but run in linear time and without recursion regardless of run length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32

# Keywords that suggest a kind of PII, or non-PII ("other"), when they appear shortly before a span.
_CONTEXT_KEYWORDS = {
    "email": "mail|write|contact|reach",
    "ip": "ip|ipv6|host|client|address|login",
    "card": "card|visa|mastercard|amex|charge|paid|pay",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|text|telefon|téléphone|teléfono",
    "ssn": "ssn|social|taxpayer",
    "iban": "iban|account|transfer|bank|konto",
    "secret": "password|passwd|pwd|secret|token|key|bearer|auth",
    "other": "order|invoice|isbn|sku|part|serial|tracking|ref|version|build|commit|sha|checksum|hash|id|total|date",
}


class CandidateGenerator(NamedTuple):
    """Generates the leftmost, non-overlapping matches of ``pattern`` in texts that match the ``hint`` prefilter.

    Setting ``check`` makes it a base rule: matches that pass are marked ``certain`` and the rest are dropped.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the trailing check digit is valid."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(F.get(doubled, digit)),
    )
    return F.aggregate(terms, F.lit(0), lambda remainder, term: (remainder + term) % 10)


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"[\[(]at",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?:{_OBFUSCATED_DOT}|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "email",
        " dot ",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ at [\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{1,4}::?){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]?\d{2,4}){2,4}(?![.-]?\w)",
    ),
    CandidateGenerator(
        "ssn", "[0-9]", r"(?<![\w.-])\d{3}([ -]?)\d{2}\1\d{4}(?![.-]?\w)"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]|[A-Z]{16}",
        r"(?<![\w-])(?=[\w-]{16})(?:[A-Za-z_-]*+\d|[A-Z]{16})[\w-]*+",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=: "'])(?<=\w["']? ?[=:] ?["']?)[^\s"',;=:]{6,}+"""
    ),
)


def find_candidates(text: Column) -> Column:
    """Return an array of candidate PII spans.

    Each span has ``kind`` (an index into ``KINDS``), ``start``, ``end``, ``certain``, ``value``, ``before`` and
    ``after``. Offsets are in code points, with the end exclusive. Spans from different generators may overlap.
    """
    by_hint: dict[str, list[Column]] = {}
    for generator in GENERATORS:
        by_hint.setdefault(generator.hint, []).append(_find_matches(text, generator))
    prefiltered = (
        F.when(text.rlike(hint), F.concat(*spans)).otherwise(F.array())
        for hint, spans in by_hint.items()
    )
    return F.concat(*prefiltered)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans. Offsets are derived from match and gap lengths, as no built-in returns them all."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.lit(generator.check is not None).alias("certain"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        spans = F.transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_span)
        return (
            F.filter(spans, lambda span: generator.check(span.value))
            if generator.check
            else spans
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def features(span: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value, length = span.value, F.length(span.value)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    format_features = [
        *(span.kind == index for index in range(len(KINDS))),
        length,
        count_matches("[0-9]"),
        count_matches("[0-9]") / length,
        count_matches("[A-Z]") / length,
        count_matches("[aeiouAEIOU]") / length,
        count_matches("[0-9][A-Za-z]|[a-z][A-Z]"),
        *(count_matches(separator) for separator in (" ", "-", r"\.", ":")),
        luhn_remainder(extract_digits(value)) == 0,
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike("^[+(0]"),
        value.rlike("^(?:4|5[1-5]|3[47]|6011)"),
        value.rlike("^(?:AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)"),
        value.rlike(r"^(?:(?:19|20)\d\d[ .-]|\d\d[.-]\d\d[.-](?:19|20))"),
        value.rlike(r"^\d{1,3}(?:[ .]\d{1,3})++$"),
        value.rlike(r"^\d{3}[ .-]\d{2,3}[ .-]\d{4}$"),
    ]
    context_features = [
        *(
            span.before.rlike(
                rf"(?iu)(?<!\pL)(?:{keywords})(?:\PL++\pL++){{0,2}}\PL*+$"
            )
            for keywords in _CONTEXT_KEYWORDS.values()
        ),
        span.before.rlike("""=[ "']*$"""),
        span.after.rlike(
            r"(?i)^ ?(?:[%€$£]|(?:usd|eur|km|kg|bytes|people|units|views)\b)"
        ),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
