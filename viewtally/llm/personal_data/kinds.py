"""Candidate patterns, validators and labeling rules for each kind of personal data.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the
start of a character run, so they take linear time and constant stack space on text of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and surnames in English, French, German and Spanish.
_FIRST_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen catherine claire daniel david elizabeth
    emma francisco hans isabelle james jane jean jennifer john jose josé juan julia klaus laura
    linda maria marie maría mary michael michel nathalie patricia paul peter philippe pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález hoffmann
    johnson jones lópez martin martínez meyer miller moreau müller pérez rodríguez schmidt
    schneider smith sánchez taylor wagner weber williams wilson
"""

# Words indicating that a capitalised phrase names a thing or place rather than a person.
_NON_PERSON_WORDS = """
    airport association avenue bank city college company corporation county court department
    foundation hospital inc institute island kingdom lane license ltd museum national public
    republic river road school software square states street united university version
"""

# Words that precede a name but are not part of it.
_NAME_CUE_WORDS = """
    ask call contact dear dr frau hello herr hi madame meet monsieur mr mrs ms prof regards señor
    señora signed sincerely thanks
"""

_STREET_WORDS = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Square Street St Way"
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo"

# Words indicating that the following number or code is not personal data.
_NON_PII_WORDS = """
    build checksum commit digest doi hash invoice isbn md5 order release serial sha1 sha256 sku
    tracking version
"""


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return (
        rf"(?iu)(?<![\p{{L}}\p{{N}}]){_alternation_pattern(words)}(?![\p{{L}}\p{{N}}])"
    )


NON_PII_CUES = _whole_word_pattern(_NON_PII_WORDS)


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data. A labeler abstains if its field is None."""

    name: str
    pattern: str
    """Regex whose leftmost, non-overlapping matches are the candidates."""

    cues: str
    """Regex for context words that indicate this kind when they precede a candidate."""

    layout: str | None = None
    """Regex for the standard format of this kind."""

    check: Callable[[Column], Column] | None = None
    """Validator for check digits and value ranges."""

    listed: str | None = None
    unlisted: str | None = None
    """Gazetteer patterns for positive (``listed``) and negative (``unlisted``) votes."""

    base: bool = False
    """Whether ``check`` alone determines the result, bypassing the classifier."""

    needs_digit: bool = True
    marker: str = ""
    """Prefilters: the pattern is skipped if the text lacks the required digit or substring."""

    doubtful: bool = False
    """Whether most candidates are false positives, so missing evidence is a negative vote."""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octet_pattern = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        term = digit.cast("int") * (position % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, r"\A(....)(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[^ ]"), 0), F.lit(0), update_mod97
        )
        == 1
    )


KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_whole_word_pattern("contact correo courriel email mail mailto write"),
        layout=r"\A[A-Za-z0-9].*\.[A-Za-z]{2,}\z",
        check=lambda value: F.lit(True),
        listed=rf"(?i)@{_alternation_pattern(_MAIL_PROVIDERS)}\.",
        base=True,
        needs_digit=False,
        marker="@",
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        cues=_whole_word_pattern("address client host ip login server"),
        layout=r"\A(?:(?:0|[1-9][0-9]{0,2})(?:\.|\z)){4}",
        check=_is_ip,
        base=True,
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues=_whole_word_pattern(
            "amex card carte credit karte mastercard tarjeta visa"
        ),
        layout=r"\A(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{3,6}){2,4})\z",
        check=_is_card,
        listed=r"\A(?:3[47]|4|5[1-5]|6011).{12}",
        base=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_whole_word_pattern(
            "call fax mobile phone tel telefon teléfono téléphone"
        ),
        layout=r"\A\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}\z",
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        base=True,
        marker="+",
    ),
    PersonalDataKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues=_whole_word_pattern(
            "call fax mobile phone tel telefon teléfono téléphone"
        ),
        layout=r"\A(?:\(|0|[0-9]{3}([.-])[0-9]{3}\1)",
    ),
    PersonalDataKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cues=_whole_word_pattern("security social ssn taxpayer"),
        check=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        marker="-",
    ),
    PersonalDataKind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues=_whole_word_pattern("account compte cuenta iban konto transfer"),
        check=_is_iban,
        listed=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PersonalDataKind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        cues=_whole_word_pattern("apikey auth bearer key passwd password secret token"),
        layout=r"\A(?:\p{XDigit}{32,}+|[A-Z0-9]{20}|(?=.*[a-z])(?=.*[A-Z]).*)\z",
        listed=r"\A(?:AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xox[abp]-)",
    ),
    PersonalDataKind(
        "birth_date",
        r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues=_whole_word_pattern(
            "birth birthday born dob geboren nacida nacido né née"
        ),
        doubtful=True,
    ),
    PersonalDataKind(
        "address",
        r"[0-9](?<![0-9].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+",
        cues=_whole_word_pattern("address deliver live lives resides ship"),
        listed=rf". .+ {_alternation_pattern(_STREET_WORDS)}\b",
        doubtful=True,
    ),
    PersonalDataKind(
        "person",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?=\p{{L}}++ \p{{Lu}})"
        rf"(?!(?iu:{_alternation_pattern(_NAME_CUE_WORDS)}) )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
        cues=_whole_word_pattern(f"{_NAME_CUE_WORDS} name patient"),
        listed=_whole_word_pattern(_FIRST_NAMES),
        unlisted=_whole_word_pattern(_NON_PERSON_WORDS),
        needs_digit=False,
        doubtful=True,
    ),
)

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
