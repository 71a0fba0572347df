"""PII recognizers and the labeling functions that vote on each candidate span."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiRecognizer:
    """Matching rules for one format of a ``kind`` of PII. All patterns use Java regex syntax.

    ``pattern`` extracts candidates from texts that match the ``needs`` prefilter. It must run in linear time and
    constant stack space, so its quantifiers are possessive and it cannot start inside a run that has already failed.
    ``cue`` is matched against the preceding context and ``listed`` against the candidate itself. If ``is_certain``,
    a candidate that passes ``check`` is reported regardless of the votes.
    """

    kind: str
    needs: str
    pattern: str
    cue: str
    listed: str | None = None
    check: Callable[[Column], Column] | None = None
    is_certain: bool = False


class Candidate(NamedTuple):
    """A candidate span and its surrounding context."""

    value: Column
    before: Column
    after: Column


class Labeler(NamedTuple):
    """A labeling function that votes 1 (PII), -1 (not PII) or 0 (abstain). ``reliability`` is its prior accuracy."""

    name: str
    reliability: float
    vote: Callable[[PiiRecognizer, Candidate], Column]


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?iu)\b(?:{'|'.join(keywords.split())})\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(digits, apply_weight), F.lit(0), lambda acc, digit: acc + digit
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


# Gazetteers: common given names and street words in English, French, German and Spanish, common top-level
# domains, and the prefixes of card networks, calling codes, IBAN countries and access keys.
_GIVEN_NAMES = _build_keyword_pattern(
    """Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Daniel David Elizabeth Emily Emma Francisco
    François Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura
    Linda Louis Lucía Manuel Maria María Marie Mary Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
)
_STREETS = _build_keyword_pattern(
    "Allee Avenida Avenue Boulevard Calle Drive Lane Platz Road Rue Straße Street"
)
_DOMAINS = (
    r"(?i)\.(?:com|org|net|edu|gov|io|info|eu|uk|us|ca|au|de|at|ch|fr|be|es|mx|it|nl)$"
)
_CARD_NETWORKS = "^(?:4|5[1-5]|2[2-7]|3[4578]|6011|65)"
_CALLING_CODES = r"^\+(?:1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[126]|9[0-5])"
_IBAN_COUNTRIES = "^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
_KEY_PREFIXES = "^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"
# Non-PII values: role mailboxes, loopback addresses, netmasks, and names of organizations and documents.
_NON_PII_PATTERN = r"^(?i:no-?reply|postmaster|webmaster)@|^(?:0|127|255)\.|" + _build_keyword_pattern(
    "Airport Association Bank Company Foundation Hospital Institute License Museum Public School University"
)
# Context keywords that precede a non-PII number or code.
_NON_PII_CONTEXT = _build_keyword_pattern(
    "build checksum commit hash invoice isbn md5 order serial sha1 sha256 sku tracking version"
)

_PHONE_CONTEXT = _build_keyword_pattern(
    "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"
)
_SALUTATIONS = "Call|Contact|Dear|Dr|Frau|Hello|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"

# The order of kinds here breaks ties when sorting spans with the same start offset.
RECOGNIZERS = (
    PiiRecognizer(
        "email",
        needs="@",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue=_build_keyword_pattern("contact correo courriel email mail write"),
        listed=_DOMAINS,
        check=lambda value: F.lit(True),
        is_certain=True,
    ),
    PiiRecognizer(
        "ip",
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cue=_build_keyword_pattern("address client host ip"),
        check=_has_valid_octets,
        is_certain=True,
    ),
    PiiRecognizer(
        "card",
        needs="[0-9]",
        pattern="[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        cue=_build_keyword_pattern(
            "amex card carte credit debit karte mastercard tarjeta visa"
        ),
        listed=_CARD_NETWORKS,
        check=_passes_luhn,
        is_certain=True,
    ),
    PiiRecognizer(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cue=_PHONE_CONTEXT,
        listed=_CALLING_CODES,
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        is_certain=True,
    ),
    PiiRecognizer(
        "phone",
        needs="[0-9]",
        pattern=r"(?=[(0-9])(?<![0-9+][ .-]?\(?)"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ /-]?[0-9]){7,9}+)(?![ .-]?[0-9])",
        cue=_PHONE_CONTEXT,
        check=lambda value: F.when(value.startswith("("), True),
    ),
    PiiRecognizer(
        "ssn",
        needs="[0-9]",
        pattern="[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cue=_build_keyword_pattern("ssn security taxpayer"),
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiRecognizer(
        "iban",
        needs="[0-9]",
        pattern="[A-Z](?<![0-9A-Z]{2})[A-Z][0-9]{2}(?: ?[0-9A-Z]{4}){2,7}+(?: ?[0-9]{1,3})?+",
        cue=_build_keyword_pattern("account compte cuenta iban konto"),
        listed=_IBAN_COUNTRIES,
        check=_passes_mod_97,
    ),
    PiiRecognizer(
        "birth_date",
        needs="[0-9]",
        pattern="[0-9](?<![0-9./-][0-9])"
        "(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})(?![0-9])",
        cue=_build_keyword_pattern(
            "birth birthday born dob geboren nacida nacido nacimiento naissance"
        ),
    ),
    PiiRecognizer(
        "address",
        needs="[0-9]",
        pattern=r"[0-9](?<![\w.+-][0-9])[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        cue=_build_keyword_pattern("address adresse dirección lives wohnt"),
        listed=_STREETS,
    ),
    PiiRecognizer(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cue=_build_keyword_pattern("api_key apikey bearer key password secret token"),
        listed=_KEY_PREFIXES,
    ),
    PiiRecognizer(
        "name",
        needs=" ",
        pattern=rf"\p{{Lu}}\p{{Ll}}++(?= \p{{Lu}})(?<!{_SALUTATIONS})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        cue=rf"\b(?:{_SALUTATIONS}|(?i:name(?: is)?|signed(?: by)?))[.:]? $",
        listed=_GIVEN_NAMES,
    ),
)


def _vote_if(text: Column, pattern: str | None, vote: int) -> Column:
    return F.when(text.rlike(pattern), vote).otherwise(0) if pattern else F.lit(0)


def _vote_on_format(shape: PiiRecognizer, span: Candidate) -> Column:
    return (
        F.coalesce(2 * shape.check(span.value).cast("int") - 1, F.lit(0))
        if shape.check
        else F.lit(0)
    )


def _vote_on_word_boundary(_: PiiRecognizer, span: Candidate) -> Column:
    return _vote_if(
        F.concat(F.right(span.before, F.lit(1)), F.left(span.after, F.lit(1))),
        r"[\p{L}\p{N}_]",
        -1,
    )


LABELERS = (
    Labeler("regex: format and checksum", 0.95, _vote_on_format),
    Labeler("regex: inside a longer word", 0.8, _vote_on_word_boundary),
    Labeler(
        "regex: one digit over and over",
        0.8,
        lambda _, span: _vote_if(_extract_digits(span.value), r"([0-9])\1{7}", -1),
    ),
    Labeler(
        "gazetteer: known name or prefix",
        0.75,
        lambda shape, span: _vote_if(span.value, shape.listed, 1),
    ),
    Labeler(
        "gazetteer: impersonal value",
        0.85,
        lambda _, span: _vote_if(span.value, _NON_PII_PATTERN, -1),
    ),
    Labeler(
        "context: personal cue",
        0.85,
        lambda shape, span: _vote_if(span.before, shape.cue, 1),
    ),
    Labeler(
        "context: impersonal cue",
        0.85,
        lambda _, span: _vote_if(span.before, _NON_PII_CONTEXT, -1),
    ),
)
