"""Regex scanners for candidate PII spans, and the labeling functions that vote on them.

Scanners favour recall and labelers are noisy. A labeler reads a span's `kind` and `value` and the
context `before` and `after` it, and votes 1 for PII, -1 for non-PII, or 0 to abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import first_match, zero_if_null

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret", "address", "name")


class Scanner(NamedTuple):
    """A regex for one kind of PII. Valid matches of a base scanner are always treated as PII."""

    kind: str
    pattern: str
    is_base: bool = False
    needs_digit: bool = True


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common names, and the keywords and prefixes that identify each kind.
GIVEN_NAMES = """Ahmed Alice Ana Anna Carlos Daniel David Elena Elizabeth Emma Fatima Hans James
    Jane Jean Jennifer John José Juan Julia Laura Linda Luis Maria Marie Mary Michael Mohammed Olga
    Paul Peter Pierre Priya Robert Sarah Sophie Thomas Wei William"""
SURNAMES = """Becker Bernard Brown Chen Davis Doe Dubois Fischer Garcia García Gonzalez Johnson
    Jones Khan Kim Kumar Lee Lopez Martin Martinez Meyer Miller Moreau Müller Nguyen Patel Rodriguez
    Rossi Schmidt Schneider Silva Singh Smith Taylor Wang Weber Williams Wilson"""
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra"
STREET_WORDS = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Way Square"
INSTITUTION_WORDS = (
    "Inc Ltd Company University Institute License Commons Foundation City States"
)
MAIL_PROVIDERS = "gmail hotmail outlook yahoo icloud proton gmx mail"
ROLE_MAILBOXES = "noreply no-reply info support sales admin webmaster postmaster"
CARD_PREFIXES = "4 51 52 53 54 55 34 37 6011 65"
CALLING_CODES = "1 7 33 34 39 44 49 55 61 81 86 91"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
KEY_PREFIXES = "AKIA ghp_ sk- xoxb-"
SECRET_WORDS = "password passwd secret token api_key apikey"

# Context keywords: positive cues appear shortly before a span, negative cues immediately before it.
CUES = {
    "email": "email e-mail mail contact write courriel correo",
    "ip": "ip host client login visitor",
    "card": "card visa mastercard amex credit karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "iban": "iban account konto compte cuenta",
    "ssn": "ssn social",
    "secret": SECRET_WORDS,
    "address": "address lives living adresse dirección",
    "name": f"name dear signed regards {TITLES}",
}
NEGATIVE_CUES = (
    "version release build isbn order invoice serial sku section tracking checksum"
)

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_MAILBOX = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Possessive quantifiers prevent backtracking, and lookbehinds anchor a match to the start of a run.
# The matches are the same as with plain patterns, but in linear time and without deep recursion.
SCANNERS = (
    Scanner(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
        needs_digit=False,
    ),
    Scanner("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_base=True),
    Scanner("card", r"[0-9](?:[ -]?[0-9])++", is_base=True),
    Scanner("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    Scanner(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        needs_digit=False,
    ),
    Scanner("ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}+"),
    Scanner("card", r"(?<!\w)(?:\d{13,19}+|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\w)"),
    Scanner(
        "phone",
        r"(?<!\d)(?:\+\d{1,3} )?(?:\(\d{2,4}\) ?|\d{3,4}[ .-])\d{3,4}[ .-]\d{4}(?!\d)",
    ),
    Scanner("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}+(?: ?\d{1,3})?"),
    Scanner("ssn", r"(?<![\d-])\d{3}-\d\d-\d{4}(?!\d)"),
    Scanner(
        "secret", rf"{_any_of(KEY_PREFIXES)}[A-Za-z0-9]{{16,}}+", needs_digit=False
    ),
    Scanner("secret", r"(?<=[=:\"']|[=:] )(?=[\w+/-]*\d)[\w+/-]{12,}+"),
    Scanner("address", rf"(?<![\w.])\d{{1,5}}+(?: {_CAPITALISED}){{2,4}}"),
    Scanner(
        "name",
        rf"(?=\p{{Lu}})(?:{_CAPITALISED} |(?<={_any_of(TITLES)}\. )){_CAPITALISED}(?! \p{{Lu}})",
        needs_digit=False,
    ),
)

_TYPICAL_FORMATS = {
    "email": r"^[A-Za-z].*[A-Za-z]{2}$",
    "ip": r"^[1-9]\d{0,2}(?:\.\d{1,3}){3}$|^\p{XDigit}{4}:",
    "card": r"^\d{4}([ -])\d{4}\1\d{4}\1\d{3,4}$",
    "phone": r"^[+(]|^\d{3}-\d{3}-\d{4}$",
    "iban": r"^[A-Z]{2}\d\d(?: \w{4}){3}",
    "secret": r"^AKIA[A-Z0-9]{16}$|^ghp_\w{36}$",
}
_KNOWN_PII_PATTERNS = {
    "email": rf"(?i)(?:@|{_AT}){_any_of(MAIL_PROVIDERS)}",
    "card": f"^{_any_of(CARD_PREFIXES)}",
    "phone": rf"^\+{_any_of(CALLING_CODES)}",
    "iban": f"^{_any_of(IBAN_COUNTRIES)}",
    "secret": f"^{_any_of(KEY_PREFIXES)}",
    "address": rf" {_any_of(STREET_WORDS)}\b",
    "name": rf"^{_any_of(f'{GIVEN_NAMES} {TITLES}')} |(?:^| ){_any_of(SURNAMES)}$",
}
_KNOWN_NON_PII_PATTERNS = {
    "email": rf"(?i)^{_any_of(ROLE_MAILBOXES)}\b",
    "ip": r"^(?:0|127|255)\.",
    "card": "^[^2-6]",
    "name": f" {_any_of(f'{INSTITUTION_WORDS} {STREET_WORDS}')}$",
}


def is_valid() -> Column:
    """Return whether a span passes its kind's checksum or range check, or null if there is none."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    checks = {
        "ip": F.when(
            ~value.contains(":"), value.rlike(rf"^(?>{octet}\.){{3}}{octet}$")
        ),
        "card": F.when(
            F.length(digits).between(12, 19), _passes_luhn(digits)
        ).otherwise(False),
        "phone": F.when(value.startswith("+"), F.length(digits).between(9, 15)),
        "iban": _iban_remainder(F.replace(value, F.lit(" "))) == 1,
        "ssn": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    }
    return _select_by_kind(checks)


def votes() -> dict[str, Column]:
    """Return each labeling function's vote expression, keyed by labeler name."""
    cue_patterns = {
        kind: rf"(?iU)\b{_any_of(words)}\b\W*(?:\w+\W+){{0,2}}$"
        for kind, words in CUES.items()
    }
    has_negative_cue = F.col("before").rlike(
        rf"(?i)\b{_any_of(NEGATIVE_CUES)}\W*(?:(?:no|number|id)\W*)?$"
    )
    is_fragment = F.col("before").rlike(r"(?:\w|\d\.)\z") | F.col("after").rlike(
        r"^(?:\w|\.\d)"
    )
    return {
        "layout": _vote(_matches_kind_pattern("value", _TYPICAL_FORMATS), F.lit(False)),
        "checksum": _vote(is_valid(), ~is_valid()),
        "gazetteer": _vote(
            _matches_kind_pattern("value", _KNOWN_PII_PATTERNS),
            _matches_kind_pattern("value", _KNOWN_NON_PII_PATTERNS),
        ),
        "cue": _vote(_matches_kind_pattern("before", cue_patterns), has_negative_cue),
        "boundary": _vote(F.lit(False), is_fragment),
    }


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches_kind_pattern(column: str, patterns: Mapping[str, str]) -> Column:
    return _select_by_kind(
        {kind: F.col(column).rlike(pattern) for kind, pattern in patterns.items()}
    )


def _select_by_kind(values: Mapping[str, Column]) -> Column:
    return first_match((F.col("kind") == kind, value) for kind, value in values.items())


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = zero_if_null(F.conv(character, 36, 10).cast("int"))
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
    )
