"""Detect and mask personal data (PII) using only DataFrame expressions.

A regex finds candidate spans, a checksum or range check validates them, and context words raise
or lower each score. The patterns use possessive quantifiers, so a long run of digits or letters is
scanned once without growing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.corpus import replace_text
from paystrata.llm.expressions import find_all, named_struct, text_or_empty
from paystrata.llm.spans import first_per_key, mask_spans, match_spans

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a number identifies an item rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.reverse(find_all(value, "[0-9]")), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check that the value is within the IBAN length range and has a valid mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = find_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), "[A-Z0-9]"
    )
    return F.size(rotated).between(15, 34) & (
        F.aggregate(rotated, F.lit(0), update_remainder) == 1
    )


def is_ip_address(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_ipv6_address(value: Column) -> Column:
    """Check that the value has eight groups, or fewer with exactly one ``::`` replacing the rest."""
    n_groups = F.size(F.split(value, ":+"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    return F.when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & (n_groups < 8)
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value has 9 to 15 digits."""
    return F.length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that no part of the SSN falls in a range that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """A pattern and validator for one kind of PII. ``base`` recognizers bypass the score threshold."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context_words: Sequence[str]
    base: bool = False

    def spans(self, text: Column) -> Column:
        """Return validated matches with ``kind``, ``start``, ``end``, ``score`` and ``base``."""

        def score_match(match: Column) -> Column:
            def context_contains(words: Sequence[str]) -> Column:
                return match.context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast(
                    "int"
                )

            evidence = context_contains(self.context_words) - context_contains(
                NEGATIVE_CONTEXT_WORDS
            )
            score = F.round(self.score + CONTEXT_WEIGHT * evidence, 2)
            return named_struct(
                kind=F.lit(self.kind),
                start=match.start,
                end=match.end,
                score=F.greatest(F.lit(0.0), F.least(score, F.lit(1.0))),
                base=F.lit(self.base),
            )

        candidates = match_spans(text, self.pattern)
        return F.transform(
            F.filter(candidates, lambda match: self.confirm(match.value)), score_match
        )


# Match only at the start of a run of local-part characters, or where the previous match ended.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_ADDRESS = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_INTERNATIONAL_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# These match standard digit groupings, so they also find numbers that appear next to other digits.
_GROUPED_CARD = (
    r"[0-9](?<![0-9-].)[0-9]{3}"
    r"(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -])[0-9]{6}\2[0-9]{5})(?![0-9])"
)
_TEN_DIGIT_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
# Only the country-specific length separates an IBAN from trailing uppercase letters or digits.
_BBAN_PATTERNS = [
    *(
        f"(?<=(?:{codes})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ),
    "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]
_IBAN = rf"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{'|'.join(_BBAN_PATTERNS)})(?!\w)"
# Global, private and link-local addresses with at least three groups.
_IPV6_ADDRESS = r"(?i)[23f](?<!\w.)[0-9a-f]{3}(?<=[23]...|f[cd]..|fe80)(?:::?[0-9a-f]{1,4}+){2,8}+(?!\w)"
_SOCIAL_SECURITY = r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"

_IP_CONTEXT_WORDS = ("address", "client", "ip")
_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "fax", "mobile", "phone", "tel", "telephone")

RECOGNIZERS = (
    Recognizer(
        "email", _EMAIL, F.isnotnull, 0.9, ("contact", "email", "mail"), base=True
    ),
    Recognizer("ip", _IP_ADDRESS, is_ip_address, 0.6, _IP_CONTEXT_WORDS, base=True),
    Recognizer("card", _DIGIT_RUN, is_card_number, 0.7, _CARD_CONTEXT_WORDS, base=True),
    Recognizer(
        "phone",
        _INTERNATIONAL_PHONE,
        is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer("ip", _IPV6_ADDRESS, is_ipv6_address, 0.6, _IP_CONTEXT_WORDS),
    Recognizer("card", _GROUPED_CARD, is_card_number, 0.7, _CARD_CONTEXT_WORDS),
    Recognizer(
        "phone",
        rf"\+[0-9]{{1,3}}[ .-]?{_TEN_DIGIT_PHONE}",
        is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        rf"(?=[(0-9])(?<![0-9]){_TEN_DIGIT_PHONE}",
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer("iban", _IBAN, is_iban, 0.8, ("account", "bank", "iban", "transfer")),
    Recognizer(
        "ssn",
        _SOCIAL_SECURITY,
        is_social_security_number,
        0.3,
        ("social security", "ssn"),
    ),
)


def find_personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans to report, sorted by kind (in recognizer order) and then by start.

    Spans are deduplicated by kind and start, preferring base spans and then the longest.
    """
    kinds = F.lit(list(dict.fromkeys(recognizer.kind for recognizer in recognizers)))
    candidates = F.concat(*[recognizer.spans(text) for recognizer in recognizers])
    return first_per_key(
        F.filter(candidates, lambda span: span.base | (span.score >= min_score)),
        key=lambda span: named_struct(
            rank=F.array_position(kinds, span.kind), start=span.start
        ),
        order=lambda span: named_struct(added=~span.base, shortness=-span.end),
    )


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and its ``spans`` from ``find_personal_data_spans``.

    Offsets are in code points. Null or empty text has no spans. Rows are processed independently,
    so duplicates and null ids get no special handling. Other columns are ignored, and empty input
    yields an empty result.
    """
    return docs.select(
        "doc_id",
        find_personal_data_spans(text_or_empty(), min_score=min_score).alias("spans"),
    )


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved, and ``n_chars`` is updated to match the masked text. Rows
    with no PII or no text are unchanged.
    """
    text = F.col("text").cast("string")
    spans = find_personal_data_spans(text_or_empty(), min_score=min_score)
    return replace_text(docs, mask_spans(text, spans))
