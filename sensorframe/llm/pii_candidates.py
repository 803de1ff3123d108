"""Where personal data is certain, where it may be, and the features that tell the cases apart. All of it is SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.llm.expressions import evaluate_once, find_regex_matches

PII_KINDS = ("email", "ip", "card", "phone")

# The standard forms. The look-behinds and possessive repeats change no match; they keep long runs linear in time and
# flat on the stack.
STANDARD_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Loose forms, which overlap and match much that is harmless.
OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
OBFUSCATED_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
HOST_PART = r"[a-z0-9-]{1,63}+"
OBFUSCATED_EMAIL = rf"[\w.%+-]{{1,64}}+{OBFUSCATED_AT}{HOST_PART}(?:{OBFUSCATED_DOT}{HOST_PART}){{1,4}}"
LOOSE_PATTERNS = (
    ("email", rf"(?i)(?<![\w.%+-]){OBFUSCATED_EMAIL}"),
    # In "me at jo.doe at example.com", the form above uses up the mailbox as a host.
    ("email", rf"(?i)(?<= at ){OBFUSCATED_EMAIL}"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    (
        "ip",
        rf"(?<![\w.])[0-9]{{1,3}}(?:(?:{OBFUSCATED_DOT}|[,-])[0-9]{{1,3}}){{3}}(?!\.?\w)",
    ),
    ("card", r"(?<!\w)[0-9]{13,19}(?!\w)"),
    ("card", r"(?<!\w)[0-9]{4}(?:[ ._/-]{1,3}[0-9]{4}){3}(?!\w)"),
    ("phone", r"(?<![\w.+/-])\(?[0-9][0-9 ()./-]{5,18}[0-9](?![./-]?\w)"),
    (
        "phone",
        r"(?<![\w.-])(?:\+[0-9]{1,3} )?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!-?\w)",
    ),
)
# Every loose form but that of an address has a digit. Every address has this part.
OBFUSCATED_AT_IGNORE_CASE = f"(?i){OBFUSCATED_AT}"

# Words that announce each kind, and words that announce harmless numbers, in English, German, French and Spanish.
PII_CUES = {
    "email": "e-?mail|mail|write|contact|reach|schreib|courriel|écri|correo|escrib",
    "ip": r"ip(?:v[46])?\b|host|server|client|address|login|ping|adresse|serveur|servidor",
    "card": "card|visa|mastercard|amex|credit|debit|kreditkarte|karte|carte|tarjeta",
    "phone": r"phone|t[eé]l(?:\b|[eé](?:ph|f))|call|mobile|cell|fax|dial|handy|ruf|appel|portable|móvil|llam",
}
NON_PII_CUES = (
    r"order|invoice|isbn|version|serial|ref\b|reference|track|ticket|item|build|total|"
    "bestell|rechnung|commande|factur|pedido"
)
UNITS = r"(?i)^ ?(?:[%$€£]|(?:usd|eur|euros?|dollars?|km|kg|ms|bytes|items|people)\b)"
DATE = r"^(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d|(?:(?:1\d|20)\d\d[ -]*)+$)"
COMMON_DOMAIN_END = r"(?i)\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$"

# A plain "at" also leads to web sites, times and prices. These tell such phrases from addresses.
PLAIN_AT = "(?i) at "
WORD_AT = "(?i)^[a-z-]+ at "
SITE_PHRASE = (
    "(?i)^(?:me|us|you|him|her|them|it|is|are|or|and|here|now|more|online|available|found|hosted|published|look|"
    r"works?|site|website|page|form) at | at www\."
)
DOMAIN_END = r"\W(?:[a-z]{2,}|[A-Z]{2,})$"

_TEXT_FIELDS = ("value", "before", "after")


def certain_spans(text: Column) -> Column:
    """The valid matches of the standard forms, as ``kind`` (a place in ``KINDS``), ``start`` and ``end``.

    An IP address has no part above 255, a card 12 to 19 digits that pass the Luhn check, and a phone 9 to 15 digits.
    A match that fails is dropped, and no part of it is tried again.
    """
    is_valid = {
        "email": lambda match: F.lit(True),
        "ip": lambda match: _has_valid_octets(match.value),
        "card": lambda match: F.length(_extract_digits(match.value)).between(12, 19)
        & _passes_luhn_check(_extract_digits(match.value)),
        "phone": lambda match: F.length(_extract_digits(match.value)).between(9, 15),
    }

    def of_kind(kind: str, has_digit: Column) -> Column:
        possible = {"email": text.contains("@"), "phone": text.contains("+")}.get(
            kind, has_digit
        )
        valid = F.filter(
            find_regex_matches(text, STANDARD_PATTERNS[kind], possible), is_valid[kind]
        )
        return F.transform(
            valid, lambda match: _with_kind(kind, match).dropFields(*_TEXT_FIELDS)
        )

    return evaluate_once(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(*(of_kind(kind, has_digit) for kind in PII_KINDS)),
    )


def candidate_spans(text: Column) -> Column:
    """The matches of all loose forms, as ``kind``, ``start``, ``end`` and an array of small integer ``features``."""

    def proposed(kind: str, pattern: str, has_digit: Column) -> Column:
        possible = (
            text.rlike(OBFUSCATED_AT_IGNORE_CASE) if kind == "email" else has_digit
        )
        return F.transform(
            find_regex_matches(text, pattern, possible),
            lambda match: _with_kind(kind, match),
        )

    spans = evaluate_once(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(proposed(*form, has_digit) for form in LOOSE_PATTERNS)
        ),
    )
    return F.transform(
        spans,
        lambda span: span.withField("features", _span_features(span)).dropFields(
            *_TEXT_FIELDS
        ),
    )


def _with_kind(kind: str, match: Column) -> Column:
    return match.withField("kind", F.lit(PII_KINDS.index(kind)))


def _span_features(span: Column) -> Column:
    value = span.value
    digits = _extract_digits(span.value)
    of_format = [
        *(span.kind == number for number in range(len(PII_KINDS))),
        F.length(digits),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(value, "[0-9]+$", 0)),
        *(
            F.regexp_count(value, F.lit(part))
            for part in ("[0-9]+", " ", r"\.", "-", "/", ":", ",", r"[\[({]")
        ),
        *(
            value.rlike(form)
            for form in (r"^\(?0", "^[2-6]", "::", "(?i)dot", DATE, COMMON_DOMAIN_END)
        ),
        *(value.rlike(form) for form in (PLAIN_AT, WORD_AT, SITE_PHRASE, DOMAIN_END)),
        _passes_luhn_check(digits) & (span.kind == PII_KINDS.index("card")),
        _has_valid_octets(value) & (span.kind == PII_KINDS.index("ip")),
    ]
    of_context = [
        F.array(
            *(span.before.rlike(rf"(?iU)\b(?:{PII_CUES[kind]})") for kind in PII_KINDS)
        )[span.kind],
        span.before.rlike(rf"(?iU)\b(?:{NON_PII_CUES})|[#$€£] ?$"),
        span.after.rlike(UNITS),
    ]
    return F.array(*(feature.cast("int") for feature in [*of_format, *of_context]))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _passes_luhn_check(digits: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), term)
    return F.aggregate(terms, F.lit(0), lambda total, part: total + part) % 10 == 0
