"""Regex detectors for candidate PII spans, and three weak labelers that vote on them.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain. Labelers read the columns ``span`` and ``before`` (the text
preceding the span). The patterns use lookbehinds and possessive quantifiers, which do not change what they match
but keep matching time linear and stack depth constant on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

from freshet.llm.expressions import regex_find_all

LABELERS = ("by_format", "by_gazetteer", "by_context")

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles Claire "
    "Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Isabelle James Jane Javier Jean Jennifer "
    "Jessica John Jorge Joseph José Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria Marie "
    "Mary María Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia Patricia Paul Pedro Peter Petra "
    "Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
# Words that end the name of a place, organization or document.
_NON_SURNAME_WORDS = (
    "Airport Avenue Bank Church City College Company County Foundation Hospital Hotel Inc Institute Island Licence "
    "License Ltd Museum Park Public River Road School Square Station Street University"
).split()
_STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
_KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
_TITLES = "Dear Dr Frau Herr Hello Hi Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
_NON_PII_CUES = "build|checksum|commit|digest|doi|hash|invoice|isbn|md5|order|release|serial|sha-?[0-9]*|version"


def _regex_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(words) + ")"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    return span.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(span: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(reverse(regex_find_all(span, "[0-9]")), luhn_term)
    return length(_extract_digits(span)).between(14, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(span: Column) -> Column:
    return length(_extract_digits(span)).between(10, 15)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(span, lit(5)), left(span, lit(4)))
    return aggregate(regex_find_all(rotated, "[A-Z0-9]"), lit(0), update_mod97) == 1


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


@dataclass(frozen=True)
class SpanDetector:
    """A candidate pattern and its labeling rules for one ``kind`` of PII.

    Attributes:
        pattern: regex whose leftmost, non-overlapping matches are the candidate spans.
        needs: cheap prefilter regex that must match every text that ``pattern`` matches.
        is_valid: strict format or checksum validator used by the format labeler, which abstains if it is unset.
        certain: whether a valid match is a base span, which is accepted regardless of the labelers' votes.
        listed, unlisted: positive and negative gazetteer patterns, matched against the span.
        cues: context keywords that indicate PII when they appear shortly before the span.
    """

    kind: str
    pattern: str
    needs: str = ""
    is_valid: Callable[[Column], Column] | None = None
    certain: bool = False
    listed: str | None = None
    unlisted: str | None = None
    cues: str | None = None

    def votes(self) -> Column:
        """Return an array with one vote per labeler, in ``LABELERS`` order."""
        span, context = col("span"), col("before")
        format_vote = (
            when(self.is_valid(span), 1).otherwise(-1) if self.is_valid else lit(0)
        )
        template = r"(?iu)\b(?:{})\b\W*(?:\w+\W+){{0,{}}}$"
        cue_pattern = self.cues and template.format(
            self.cues, 0 if self.kind == "name" else 2
        )
        return array(
            format_vote,
            _vote(span, self.listed, self.unlisted),
            _vote(context, cue_pattern, template.format(_NON_PII_CUES, 1)),
        )


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    matches = [
        text.rlike(pattern) if pattern else lit(False)
        for pattern in (negative_pattern, positive_pattern)
    ]
    return when(matches[0], -1).when(matches[1], 1).otherwise(0)


_DIGIT_PATTERN = "[0-9]"
_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|mailto|reach|write"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"

BASE_DETECTORS = (
    SpanDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=lambda _: lit(True),
        certain=True,
        listed=rf"(?i)@{_regex_alternation(_MAIL_PROVIDERS)}\.",
        cues=_MAIL_CUES,
    ),
    SpanDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGIT_PATTERN,
        is_valid=_is_ip,
        certain=True,
        unlisted=r"^(?:0|127|255)\.",
        cues="client|host|ip|server",
    ),
    SpanDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=_DIGIT_PATTERN,
        is_valid=_is_card,
        certain=True,
        listed=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[\x20-]?[0-9]){13,14}$",
        unlisted=r"^[0-9](?:[\x20-]?[0-9]){0,11}$",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
    ),
    SpanDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=_DIGIT_PATTERN,
        is_valid=_is_phone,
        certain=True,
        listed=r"^\+(?:1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]).{7}",
        unlisted=r"^.{0,7}$",
        cues=_PHONE_CUES,
    ),
)

DETECTORS = (
    *BASE_DETECTORS,
    SpanDetector(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(]",
        is_valid=_regex_validator(r"[\]). ][A-Za-z]{2,}$"),
        listed=rf"(?i)\b{_regex_alternation(_MAIL_PROVIDERS)}\b",
        cues=_MAIL_CUES,
    ),
    SpanDetector(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        needs=_DIGIT_PATTERN,
        is_valid=_regex_validator(r"^\w{4}(?::\w+){7}$|^\w{4}(?::\w+)*::\w+(?::\w+)*$"),
        listed="^2[0-9A-Fa-f]{3}:",
        unlisted="^[0-9]{1,2}:",
        cues="client|host|ip|ipv6|server",
    ),
    SpanDetector(
        "phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])",
        needs=_DIGIT_PATTERN,
        is_valid=_regex_validator(
            r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^\(?0[1-9]"
        ),
        unlisted=r"^\(?8(?:00|33|44|55|66|77|88)\D",
        cues=_PHONE_CUES,
    ),
    SpanDetector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs=_DIGIT_PATTERN,
        is_valid=_regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="social security|ssn",
    ),
    SpanDetector(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs=_DIGIT_PATTERN,
        is_valid=_is_iban,
        listed=f"^{_regex_alternation(_IBAN_COUNTRIES)}",
        cues="account|compte|cuenta|iban|konto",
    ),
    SpanDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        needs=_DIGIT_PATTERN,
        listed=f"^{_regex_alternation(_KEY_PREFIXES)}",
        cues=r"bearer|\w*key|\w*passw(?:or)?d|\w*secret|\w*token",
    ),
    SpanDetector(
        "address",
        rf"(?<!\w)[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_regex_alternation(_STREET_TYPES)}\b",
        needs=_DIGIT_PATTERN,
        listed=" (?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street)$",
        cues="address|deliver|lives?|resides?|ship",
    ),
    SpanDetector(
        "name",
        rf"[A-ZÀ-Þ](?<!\p{{L}}.)\p{{Ll}}++(?<!{_regex_alternation(_TITLES)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        listed=rf"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
        unlisted=rf" {_regex_alternation(_NON_SURNAME_WORDS)}$",
        cues="|".join([*_TITLES, "name is", "signed", "sincerely"]),
    ),
)
