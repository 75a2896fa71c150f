"""PII entity types: the patterns that find candidates, and the labeling functions that vote on them.

The patterns use possessive quantifiers and only match from the start of a run of matching characters,
so no input causes backtracking or recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    sequence,
    split,
    substr,
    translate,
    when,
)

from wardline.functions.columns import let
from wardline.llm.spans import keyword_pattern


@dataclass(frozen=True)
class Labeler:
    """Labeling function that votes 1 if only ``pro`` matches, -1 if only ``con`` does, and 0 (abstain) otherwise."""

    pro: str | None = None
    con: str | None = None

    def vote(self, text: Column) -> Column:
        pro, con = (
            text.rlike(pattern).cast("int") if pattern else lit(0)
            for pattern in (self.pro, self.con)
        )
        return pro - con


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of PII.

    Candidates are the matches of ``pattern`` that pass the ``admits`` validator, in texts that match ``trigger``.
    The ``regex`` and ``gazetteer`` labelers are applied to the span, and ``context`` to the preceding text.
    If ``certain`` is set, candidates are reported regardless of the votes.
    """

    name: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    admits: Callable[[Column], Column] | None = None
    certain: bool = False
    trigger: str | None = "[0-9]"


def _full_match_labeler(pattern: str) -> Labeler:
    return Labeler(f"^(?:{pattern})$", f"^(?!(?:{pattern})$)")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def luhn_value(pos: Column) -> Column:
            digit = substr(reversed_digits, pos, lit(1))
            return (
                when(pos % 2 == 0, translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        checksum = aggregate(
            sequence(lit(1), length(reversed_digits)),
            lit(0),
            lambda acc, pos: acc + luhn_value(pos),
        )
        return when(
            length(reversed_digits).between(13, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(reverse(_extract_digits(value)), passes_luhn)


# Common English, German, French and Spanish given names and family names.
_FIRST_NAMES = """
    alice ana andrew anna anne antonio barbara bob camille carlos carmen charles claire daniel david elizabeth emily
    emma françois hans isabel jacques james jane jean jennifer john jose josé joseph juan julia jürgen karen klaus
    laura linda luis manuel maria maría marie mary michael patricia paul peter pierre richard robert sabine sarah
    sophie stefan susan thomas ursula william wolfgang
    anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález hernández johnson
    jones lefebvre lópez martin martínez meyer miller moreau müller pérez rodríguez sánchez schmidt schneider smith
    taylor wagner weber williams wilson
"""
# Words indicating that a capitalised phrase names an organisation, a place or a work.
_NON_PERSON_WORDS = """
    agency avenue bank city college commons company corporation council department foundation general hospital inc
    institute licence license ltd museum national new public road school software states street united university
    version
"""
_TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
_SENTENCE_STARTERS = "Ask Call Contact Dear Email Hello Hi Meet Patient Thanks The"
_STREET_WORDS = "ave avenida avenue blvd boulevard calle court drive lane place rd road rue square st street way"
# Issuer prefixes of the major card networks, and common IBAN country codes.
_ISSUER_PREFIX_PATTERN = (
    "(?:2[2-7]|3[04-8]|4|5[0-8]|6[0-7]|AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE).*"
)
_CARD_NUMBER_PATTERN = (
    "[0-9]{4}([ -]?)(?:[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}|[0-9]{6}\\1[0-9]{5})"
)
_IBAN_PATTERN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

_NON_PERSONAL_CONTEXT_PATTERN = keyword_pattern(
    "barcode build invoice isbn item model order part reference serial sku tracking version"
)
_PAYMENT_CONTEXT_LABELER = Labeler(
    keyword_pattern(
        "account amex card carte credit iban karte konto mastercard tarjeta visa"
    ),
    _NON_PERSONAL_CONTEXT_PATTERN,
)
_PHONE_CONTEXT_LABELER = Labeler(
    keyword_pattern(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    _NON_PERSONAL_CONTEXT_PATTERN,
)
_TOLL_FREE_PATTERN = r"^(?:\+1\W*)?\(?8(?:00|33|44|55|66|77|88)"
_EMAIL_CONTEXT_LABELER = Labeler(
    keyword_pattern("contact correo courriel email kontakt mail reach write")
)
_EMAIL_GAZETTEER_LABELER = Labeler(
    keyword_pattern(f"{_FIRST_NAMES} gmail gmx hotmail icloud outlook proton yahoo"),
    "(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)\\b",
)

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=_full_match_labeler(r"[^@.][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}"),
        gazetteer=_EMAIL_GAZETTEER_LABELER,
        context=_EMAIL_CONTEXT_LABELER,
        certain=True,
        trigger="@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        regex=_full_match_labeler(r"[1-9][0-9]*(?:\.(?:0|[1-9][0-9]*)){3}"),
        gazetteer=Labeler(
            con=r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\."
        ),
        context=Labeler(
            keyword_pattern("address client host ip login visitor"),
            _NON_PERSONAL_CONTEXT_PATTERN,
        ),
        admits=_is_ip,
        certain=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        regex=_full_match_labeler(_CARD_NUMBER_PATTERN),
        gazetteer=_full_match_labeler(_ISSUER_PREFIX_PATTERN),
        context=_PAYMENT_CONTEXT_LABELER,
        admits=_is_card,
        certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        regex=_full_match_labeler(r"\+[1-9](?:[ .-]?\(?[0-9]\)?){8,14}"),
        gazetteer=Labeler(con=_TOLL_FREE_PATTERN),
        context=_PHONE_CONTEXT_LABELER,
        admits=lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
    ),
    # Bank account numbers and mistyped card numbers. An invalid check digit counts as a negative vote.
    EntityType(
        "account",
        rf"(?=[0-9A-Z])(?<![\w+.])(?:{_IBAN_PATTERN}|[0-9](?:[ -]?[0-9]){{12,18}}+)(?![ -]?[0-9]|\w)",
        regex=_full_match_labeler(_IBAN_PATTERN),
        gazetteer=_full_match_labeler(_ISSUER_PREFIX_PATTERN),
        context=_PAYMENT_CONTEXT_LABELER,
        admits=lambda value: value.rlike("^[A-Z]") | ~_is_card(value),
    ),
    EntityType(
        "address",
        rf"(?=[0-9])(?<![\w.-])[0-9]{{1,5}},?(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        regex=Labeler(con="^(?:0|(?:19|20)[0-9]{2},)"),
        gazetteer=Labeler(keyword_pattern(_STREET_WORDS)),
        context=Labeler(
            keyword_pattern(
                "address adresse deliver dirección habite lives resides vive wohnt"
            ),
            keyword_pattern("chapter copyright"),
        ),
    ),
    EntityType(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        regex=Labeler(con="^(?!.*(?:19|20)[0-9]{2})"),
        gazetteer=Labeler(con="^(?:1900-01-01|1970-01-01|9999-12-31)$"),
        context=Labeler(
            keyword_pattern("birth birthday born dob geboren nacida nacido naissance"),
            keyword_pattern("published released updated"),
        ),
    ),
    EntityType(
        "local_number",
        r"(?=[0-9(])(?<![\w+(-]|[0-9)][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!-?\w)",
        regex=_full_match_labeler(r"\(?[2-9][0-9]{2}\W+[2-9].*"),
        gazetteer=Labeler(con=_TOLL_FREE_PATTERN),
        context=_PHONE_CONTEXT_LABELER,
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!(?:{'|'.join(f'{_TITLES} {_SENTENCE_STARTERS}'.split())}) )"
        rf"{_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}(?!\p{{L}})",
        regex=Labeler(con=r"^(\S+) \1|\p{L}{20}"),
        gazetteer=Labeler(
            keyword_pattern(_FIRST_NAMES), keyword_pattern(_NON_PERSON_WORDS)
        ),
        context=Labeler(
            keyword_pattern(
                f"{_TITLES} author contact dear name named nom nombre patient regards signed"
            )
            + r"(?: is)?\W*$"
        ),
        trigger=None,
    ),
    EntityType(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        regex=_full_match_labeler("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        gazetteer=Labeler(con=r"^([0-9])(?:\1|-)+$"),
        context=Labeler(
            keyword_pattern("id identity insurance security ssn taxpayer"),
            _NON_PERSONAL_CONTEXT_PATTERN,
        ),
    ),
)
