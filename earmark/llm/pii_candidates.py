"""PII span extraction: strict formats that are always accepted, and candidates with features for a model to score.

The patterns use possessive quantifiers and never restart inside a run that already failed to match. They match
the same text as their plain equivalents, but in linear time and without recursion, on runs of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.llm.columns import bind_once, make_struct
from earmark.llm.spans import find_matches

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_STREET_SUFFIX_PATTERN = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Dr|Way|Court|Ct"
)

# High-recall (kind, pattern) pairs. Their matches can overlap each other and the strict formats.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[a-z0-9-]++(?:{_DOT_PATTERN}[a-z]{{2,}}+)++",
    ),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?<!:)"),
    ("card", r"[0-9](?:[ .-]?[0-9]){12,}+"),
    ("phone", r"[+(0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
    ("phone", r"[0-9](?:[.-]?[0-9]){6,}+"),
    ("national_id", r"[0-9]{3}[ -]?[0-9]{2,3}[ -]?[0-9]{3,4}"),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?"),
    ("birth_date", r"[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{1,4}+"),
    (
        "address",
        rf"[0-9]{{1,5}}+ (?:[A-Z][a-z]++ ){{1,3}}(?:{_STREET_SUFFIX_PATTERN})\b",
    ),
)

# Keywords that typically precede each PII kind, and keywords that typically precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "ipv6", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "paid with"),
    "phone": ("phone", "tel", "call", "mobile", "cell", "fax"),
    "national_id": ("ssn", "sin", "social security number", "tax id"),
    "iban": ("iban", "bank account", "transfer to"),
    "birth_date": ("born", "born on", "dob", "date of birth", "birthday"),
    "address": ("address", "lives at", "ship to"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "part",
    "ref",
    "total",
    "tracking",
    "released",
)
KINDS = tuple(CONTEXT_KEYWORDS)

_MAX_FEATURE_VALUE = 63


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _is_valid_card(value: Column) -> Column:
    return bind_once(
        extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & (luhn_remainder(digits) == 0),
    )


# Maps kind to (pattern, validator). A match that fails validation is dropped, and its substrings are not retried.
STRICT_FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9]){15,}+", _is_valid_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
}


def find_strict_spans(text: Column) -> Column:
    """Return ``(kind, start, end)`` for every valid match of a strict format."""

    def find_spans_of_kind(kind: str) -> Column:
        pattern, is_valid = STRICT_FORMATS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return F.transform(
            valid_matches,
            lambda match: make_struct(
                kind=F.lit(kind), start=match["start"], end=match["end"]
            ),
        )

    return F.concat(*map(find_spans_of_kind, STRICT_FORMATS))


def find_candidate_spans(text: Column) -> Column:
    """Return ``(kind, start, end, features)`` for every match of a candidate pattern."""

    def find_candidates(kind: str, pattern: str) -> Column:
        def build_candidate(match: Column) -> Column:
            return make_struct(
                kind=F.lit(kind),
                is_announced=_ends_with_keyword(
                    match["before"], CONTEXT_KEYWORDS[kind]
                ),
                match=match,
            )

        return F.transform(find_matches(text, pattern), build_candidate)

    return F.transform(
        F.concat(*(find_candidates(*entry) for entry in CANDIDATE_PATTERNS)),
        lambda candidate: make_struct(
            kind=candidate["kind"],
            start=candidate["match"]["start"],
            end=candidate["match"]["end"],
            features=_extract_features(candidate),
        ),
    )


def _extract_features(candidate: Column) -> Column:
    value, left_context, right_context = (
        candidate["match"][name] for name in ("value", "before", "after")
    )
    digits = extract_digits(value)
    format_features = [
        F.array_position(F.lit(list(KINDS)), candidate["kind"]),
        F.length(value),
        F.length(digits),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]+", "[A-Za-z]", " ", "-", r"\.", "/", ":", "::")
        ),
        value.rlike(r"[\[(@]"),
        value.startswith("+"),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.coalesce(F.left(digits, F.lit(1)).try_cast("int"), F.lit(10)),
        F.length(digits).between(9, 19) & (luhn_remainder(digits) == 0),
    ]
    context_features = [
        candidate["is_announced"],
        _ends_with_keyword(left_context, NON_PII_KEYWORDS),
        left_context.rlike(r"(?:[\w$€£#(+]|[0-9)][ ./-])\z"),
        right_context.rlike(r"^(?:[\w%]|[ .,/:-][0-9])"),
    ]
    return F.array(
        *(
            F.least(feature.cast("int"), F.lit(_MAX_FEATURE_VALUE))
            for feature in format_features + context_features
        )
    )


def _ends_with_keyword(left_context: Column, keywords: tuple[str, ...]) -> Column:
    """Check whether a keyword precedes the span with at most two words in between."""
    return left_context.rlike(
        rf"(?i)\b(?:{'|'.join(keywords)})\b(?:\W+\w+){{0,2}}\W*\z"
    )
