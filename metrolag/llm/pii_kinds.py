"""PII types and their regex patterns, validators, gazetteers and context keywords.

The patterns never backtrack into a repeated group and never restart inside a run that already failed to
match, so they run in linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolag.llm.arrays import let

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Andrew Peter Paul
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Olivia Alice Jane
    Jean Pierre Michel Philippe Alain Nicolas François Marie Nathalie Isabelle Sylvie Catherine Camille Sophie
    Hans Klaus Wolfgang Jürgen Stefan Andreas Lukas Ursula Monika Petra Sabine Anna Katrin Julia
    José Antonio Manuel Francisco Juan Javier Carlos Miguel Luis María Carmen Ana Isabel Laura Lucía
""".split()

# Capitalised words that indicate a place, an organisation or the title of a work rather than a person.
NON_NAME_WORDS = """
    The This That New North South East West United Saint Street Road Avenue Station City County River Park
    University College School Hospital Church Bank Company Group Institute Ministry General Public License
""".split()

# Titles and greetings that precede a name but are not part of it.
SALUTATIONS = (
    "Mr Mrs Ms Dr Prof Dear Hello Hi Monsieur Madame Herr Frau Señor Señora".split()
)

# Config keys that hold credentials, and placeholder values that are not real secrets.
SECRET_KEYWORDS = (
    "password passwd passphrase pwd secret token api_key api-key apikey".split()
)
_PLACEHOLDER_PATTERN = (
    r"(?i)^[$<{%*]|^(?:changeme|example|password|redacted|required|your)"
)

MAIL_PROVIDERS = "gmail googlemail yahoo hotmail outlook icloud aol proton protonmail gmx yandex naver".split()

# Context keywords suggesting that a number or code is not a personal identifier.
NON_PII_CUES = "version release build order invoice serial tracking isbn sku part commit checksum hash".split()


def any_word_pattern(words: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6_address(match: Column) -> Column:
    """Check for eight groups, or fewer with one double colon. Requiring a digit rules out code like ``a::b::c``."""
    num_groups, num_double_colons = (
        F.regexp_count(match, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    is_complete = F.when(num_double_colons == 1, num_groups.between(2, 7)).otherwise(
        num_groups == 8
    )
    return (
        is_complete
        & match.rlike("[0-9]")
        & match.rlike("^[^:]{3}")
        & ~match.rlike(":::|[^:]:$")
    )


def _is_card_number(match: Column) -> Column:
    """Check that the match has 16 to 19 digits and a valid Luhn checksum."""

    def is_valid(digits: Column) -> Column:
        values = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(
            values,
            lambda digit, i: digit
            + i % 2 * F.when(digit > 4, digit - 9).otherwise(digit),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), is_valid)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: rotate left by four characters, map letters to 10-35 and expect 1 modulo 97."""
    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection rule for one format of a PII type.

    ``pattern`` only runs on texts that match the ``hint`` prefilter. ``check`` validates a match and returns
    null if the format is inconclusive. If ``certain`` is set, valid matches are always reported.
    ``listed`` and ``excluded`` are the positive and negative gazetteers, and ``cues`` are context keywords.
    """

    name: str
    pattern: str
    cues: str
    hint: str = "[0-9]"
    check: Callable[[Column], Column] = lambda match: F.lit(None).cast("boolean")
    certain: bool = False
    listed: str = "(?!)"
    excluded: str = "(?!)"


EMAIL = PiiKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    cues="mail email contact write reach courriel correo",
    hint="@",
    check=lambda match: F.lit(True),
    certain=True,
    listed=f"(?i){any_word_pattern(MAIL_PROVIDERS)}",
    excluded="(?i)^(?:no-?reply|info|support|sales|admin|webmaster)\\b",
)
IP = PiiKind(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    cues="ip address host server client login logged",
    check=_is_ipv4_address,
    certain=True,
    # Loopback and private ranges.
    excluded=r"^(?:0|10|127|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\.",
)
CARD = PiiKind(
    "card",
    # A digit run matches in full or not at all, so skipping runs too short for a card does not affect other matches.
    r"[0-9](?:[ -]?+[0-9]){12,}+",
    cues="card visa mastercard amex credit debit carte karte kreditkarte tarjeta",
    check=_is_card_number,
    certain=True,
    # Issuer prefixes of the major card networks.
    listed="^(?:4|5[1-5]|3[47]|6011|65)",
)
PHONE = PiiKind(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    cues="phone telephone tel call mobile cell fax téléphone telefon handy teléfono móvil",
    check=lambda match: F.length(_extract_digits(match)).between(8, 15),
    certain=True,
    # Calling codes of large countries (listed) and toll-free prefixes (excluded).
    listed=r"^\+(?:1|33|34|44|49|52|81|82|86|91)",
    excluded=r"^(?:\+1)?[ (]*0?8(?:00|88|77|66)",
)

_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))

_CAPITALISED_WORD_PATTERN = r"\p{Lu}(?<!\p{L}.)\p{Ll}++"
_NOT_AFTER_SALUTATION = f"(?<!{any_word_pattern(SALUTATIONS)})"
# A given name starts a new match unless it follows another, so it is not merged with a sentence's first word.
_NOT_BEFORE_NEW_NAME = f"(?>(?! {any_word_pattern(GIVEN_NAMES)} \\p{{Lu}})|(?<={any_word_pattern(GIVEN_NAMES)}))"

_SECRET_ASSIGNMENT_PATTERN = rf"""(?i:{"|".join(SECRET_KEYWORDS)})["']? ?[:=]"""

PII_KINDS = (
    EMAIL,
    IP,
    CARD,
    PHONE,
    replace(
        EMAIL,
        pattern=rf"(?<![\w.])[\w.]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        hint=r"dot[\]) ]",
        certain=False,
    ),
    PiiKind(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues=PHONE.cues,
        check=lambda match: F.when(match.startswith("("), True),
        excluded=PHONE.excluded,
    ),
    replace(
        IP,
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{0,4}+(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}+:",
        check=_is_ipv6_address,
        certain=False,
        # Link-local and private ranges.
        excluded="(?i)^(?:fe80|f[cd][0-9a-f]{2}):",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        cues="iban account transfer compte konto cuenta",
        check=_is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="ssn social security taxpayer",
        check=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="token key secret password passwd bearer credential",
        # Prefixes of well-known access keys.
        listed="^(?:AKIA|AIza|ghp_|sk[_-]|xox[bp]-)",
    ),
    PiiKind(
        "secret",
        rf"""(?<=[:=] ?["']?)(?<={_SECRET_ASSIGNMENT_PATTERN} ?["']?)[^\s"',;]{{6,}}+""",
        cues=" ".join(SECRET_KEYWORDS),
        hint=f"[:=](?<={_SECRET_ASSIGNMENT_PATTERN})",
        check=lambda match: match.rlike(r"[^\p{L}.]")
        & ~match.rlike(_PLACEHOLDER_PATTERN),
        excluded=_PLACEHOLDER_PATTERN,
    ),
    PiiKind(
        "name",
        rf"{_CAPITALISED_WORD_PATTERN}(?= \p{{Lu}}){_NOT_AFTER_SALUTATION}(?:{_NOT_BEFORE_NEW_NAME} {_CAPITALISED_WORD_PATTERN}{_NOT_AFTER_SALUTATION})++",
        cues=" ".join([*SALUTATIONS, "name", "signed", "regards"]),
        hint=" ",
        listed=f"^{any_word_pattern(GIVEN_NAMES)}",
        excluded=any_word_pattern(NON_NAME_WORDS),
    ),
)

# Distinct PII type names, in reporting order.
PII_KIND_NAMES = tuple(dict.fromkeys(kind.name for kind in PII_KINDS))
