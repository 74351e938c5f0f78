"""Spark SQL expressions that extract candidate PII spans and their features.

Every regex runs in linear time and without recursion, so no input can stall a task or overflow
its stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.frames import evaluate_once

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from the leftmost, non-overlapping matches of ``pattern``.

    ``clue`` is a cheap prefilter regex that every match contains; texts without it are skipped.
    A generator with a validation ``rule`` needs no model: matches that pass the rule are PII and
    the rest are dropped.
    """

    kind: str
    clue: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
    CandidateGenerator(
        "local_phone", _DIGIT, r"(?<![\w+])\(?\d(?:[ ().-]{0,2}\d){6,11}(?!\w)"
    ),
    CandidateGenerator("account", _DIGIT, r"(?<![\w+])\d(?:[ -]?\d){8,18}(?!\w)"),
    CandidateGenerator("national_id", _DIGIT, r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", _DIGIT, r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "birth_date", _DIGIT, r"(?<![\w./-])\d{1,4}[./-]\d\d?[./-]\d{2,4}(?!\w)"
    ),
    CandidateGenerator(
        "secret", _DIGIT, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+={0,2}"
    ),
    CandidateGenerator(
        "address",
        _DIGIT,
        r"(?<!\w)\d{1,5} (?:[A-Z][a-z]{1,20} ){1,3}"
        r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)(?!\w)",
    ),
    CandidateGenerator(
        "ipv6", ":", r"(?i)(?<![\w:])(?:[\da-f]{0,4}:){2,7}[\da-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "masked_email",
        r"(?i)dot[\]) ]",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,4}",
    ),
)
PII_KINDS = tuple(generator.kind for generator in CANDIDATE_GENERATORS)
RULE_BASED_KINDS = tuple(
    generator.kind for generator in CANDIDATE_GENERATORS if generator.rule
)

# Keywords that indicate a span's kind when they appear shortly before it.
_CONTEXT_KEYWORDS = {
    "phone": "phone|tel|telephone|mobile|cell|fax|call|dial|whatsapp",
    "account": "account|acct|card|visa|iban|bank|passport|ssn|social security|tax id",
    "birth": "born|birth|birthday|dob",
    "secret": "token|key|apikey|secret|password|passwd|pwd|bearer|auth",
    "thing": "order|invoice|tracking|isbn|sku|part|serial|version|commit|sha|md5|checksum|total",
}


def _regexp_count_sql(pattern: str) -> str:
    return f"regexp_count(span.match, r'{pattern}')"


# Kind, format and context features, as SQL expressions over a candidate struct named ``span``.
FEATURES = {
    **{
        f"is_{kind}": f"span.kind = '{kind}'"
        for kind in PII_KINDS
        if kind not in RULE_BASED_KINDS
    },
    "length": "length(span.match)",
    "digits": _regexp_count_sql("[0-9]"),
    "lower_case": _regexp_count_sql("[a-z]"),
    "upper_case": _regexp_count_sql("[A-Z]"),
    "spaces": _regexp_count_sql(" "),
    "hyphens": _regexp_count_sql("-"),
    "dots": _regexp_count_sql(r"\."),
    "colons": _regexp_count_sql(":"),
    "brackets": _regexp_count_sql(r"[\[(]"),
    "key_prefix": "span.match rlike '^(AKIA|ghp_|sk-|xox[bp]-)'",
    **{
        f"{name}_cue": f"span.before rlike '(?i)(?<![a-z])({keywords})(?![a-z])'"
        for name, keywords in _CONTEXT_KEYWORDS.items()
    },
    "assigned": r"span.before rlike r'[:=]\W*$'",
    "unit": r"span.after rlike r'(?i)^ ?(usd|eur|km|kg|bytes|people|units)(?![a-z])'",
}
FEATURE_VECTOR_SQL = (
    f"array({', '.join(f'double({value})' for value in FEATURES.values())})"
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Spans of different kinds may overlap.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, the ``match``,
    and the context ``before`` and ``after`` it, truncated at adjacent matches of the same kind.
    """
    spans_by_prefilter = {}
    for generator in CANDIDATE_GENERATORS:
        spans_by_prefilter.setdefault(generator.clue, []).append(
            _find_candidate_spans(text, generator)
        )
    span_arrays = (
        F.when(text.rlike(prefilter), F.concat(*spans))
        for prefilter, spans in spans_by_prefilter.items()
    )
    return F.flatten(F.array_compact(F.array(*span_arrays)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(numbers: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.aggregate(levels, numbers, scan_step)

    return evaluate_once(values, scan)


def _find_candidate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return the candidate spans for one generator.

    Spark returns regex matches without their offsets, so these are computed as a prefix sum of
    the match and gap lengths.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(lengths, lambda left, right: left + right),
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("match"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, generator.pattern))
        return F.struct(matches.alias("matches"), gaps.alias("gaps"))

    spans = evaluate_once(
        evaluate_once(
            F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps
        ),
        build_spans,
    )
    return (
        F.filter(spans, lambda span: generator.rule(span["match"]))
        if generator.rule
        else spans
    )
