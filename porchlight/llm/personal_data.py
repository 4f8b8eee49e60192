"""Detect personal data (PII) in text using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum checks them, and context
words raise or lower each span's score. Rows are processed independently, so there is no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import let, total
from porchlight.llm.spans import find_matches, search_with_prefilter

POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15
# Context words that suggest a number or address does not identify a person.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "placeholder",
    "sample",
    "serial",
    "tracking",
    "version",
)
# Countries whose IBANs (ISO 13616) end with a full group of four characters, keyed by IBAN length.
# The length is the only way to separate such an IBAN from a following word, such as BIC or EUR.
FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is the score of a validated match before context adjustments.

    ``hint`` is a cheap prefilter pattern that every match contains, used to skip most texts early.
    """

    kind: str
    pattern: str
    score: float
    cues: Sequence[str]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = ""


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum used by payment card numbers and IMEIs."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the ISO 7064 mod-97 checksum of an IBAN without spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        shift = F.when(character <= "9", 10).otherwise(100)
        return (remainder * shift + F.conv(character, 36, 10).cast("int")) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_luhn_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & passes_luhn(digits)

    return lambda match: let(_extract_digits(match), is_valid)


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_bank_account(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod97(iban),
    )


def _bank_account_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    exact = (
        f"(?:{codes})[0-9]{{2}}{group}{{{length // 4 - 1}}}"
        for length, codes in FULL_GROUP_COUNTRIES.items()
    )
    fallback = "[A-Z]{2}[0-9]{2}" + group + "{2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*exact, fallback])})\b"


_numeric_recognizer = partial(Recognizer, hint="[0-9]")
# These meet the default score threshold in any context. The lookbehinds and possessive quantifiers do not change the
# matches; they keep matching time linear and stack depth bounded on very long runs of letters or digits.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("contact", "e-mail", "email", "mail", "write"),
        hint="@",
    ),
    _numeric_recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip"),
        _is_ip_address,
    ),
    _numeric_recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa"),
        _make_luhn_validator(16, 19),
    ),
    _numeric_recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel"),
        _is_phone_number,
    ),
)
# Additional recognizers. The last three are prone to false positives and are reported only near one of their cues.
EXTRA_RECOGNIZERS = (
    _numeric_recognizer(
        "iban",
        _bank_account_pattern(),
        0.85,
        ("account", "bank", "iban", "transfer"),
        _is_bank_account,
    ),
    _numeric_recognizer(
        "amex",
        r"(?<![0-9][ -]?)3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![ -]?[0-9])",
        0.55,
        ("amex", "card", "credit"),
        _make_luhn_validator(15, 15),
    ),
    _numeric_recognizer(
        "imei",
        r"(?<![0-9])[0-9]{15}(?![0-9])",
        0.3,
        ("device", "handset", "imei"),
        _make_luhn_validator(15, 15),
    ),
    _numeric_recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.4,
        ("social security", "ssn"),
    ),
    _numeric_recognizer(
        "tel",
        r"(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.4,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
) -> DataFrame:
    """Add a ``personal_data`` array of spans (``kind``, ``start``, ``end``, ``score``) ordered by recognizer and start.

    Matches of one kind are leftmost and non-overlapping, and a match that fails validation is dropped without a retry.
    Different kinds may overlap. Context extends ``context_chars`` to either side, but not past an adjacent match of
    the same pattern. Texts are never truncated, null or empty texts have no spans, and all rows are preserved,
    including duplicates. Use :func:`porchlight.llm.spans.redact` to redact the spans.
    """
    searches = [
        (recognizer.hint, _find_scored_spans(F.col(text), recognizer, context_chars))
        for recognizer in recognizers
    ]
    spans = search_with_prefilter(F.col(text), searches)
    return docs.withColumn(
        "personal_data", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _find_scored_spans(
    text: Column, recognizer: Recognizer, context_chars: int
) -> Column:
    def score_match(match: Column) -> Column:
        context_size = F.lit(context_chars)
        context = F.concat_ws(
            " ",
            F.right(match["before"], context_size),
            F.left(match["after"], context_size),
        )
        adjustment = POSITIVE_CONTEXT_BONUS * _contains_any_word(
            context, recognizer.cues
        ) - NEGATIVE_CONTEXT_PENALTY * _contains_any_word(
            context, NEGATIVE_CONTEXT_WORDS
        )
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 4).alias(
                "score"
            ),
        )

    valid_matches = F.filter(
        find_matches(text, recognizer.pattern),
        lambda match: recognizer.confirm(match["text"]),
    )
    return F.transform(valid_matches, score_match)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the words (case-insensitive), otherwise 0."""
    return (
        context.rlike(rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b").cast("int")
        if words
        else F.lit(0)
    )
