"""PII entity types and the Java regular expressions that detect them."""

from dataclasses import dataclass

# Common given names, by script and gender. Surrogates are drawn from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma "
        "Fatima Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria "
        "María Marie Mary Monika Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael "
        "Miguel Mohammed Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Lowercase character classes and their replacement alphabets. Vowels map to vowels so that
# surrogate names stay pronounceable.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-åè-ïò-öù-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αεηιουωάέήίόύώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴林文明华"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)


@dataclass(frozen=True)
class EntityType:
    """A PII pattern, with the non-identifying prefix (``head``) and suffix (``tail``) to keep."""

    name: str
    pattern: str
    head: str = ""
    tail: str = ""


WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
_NAME_PART = rf"(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}++{WORD_END}"
NAME_WORD = f"{_NAME_PART}(?:-{_NAME_PART})*+"
TITLE = (
    r"(?:(?:Mrs|Mr|Ms|Dr|Prof|Mme|Sra|Sr)\.?|Miss|Herr|Frau|Monsieur|Madame|Señora?) "
)

_GIVEN = f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
_PARTICLE = "(?:van|von|der|den|del|de|da|di|du|la|bin|ibn)"
_SECRET_LABEL = r"""(?i:token|secret|password|passwd|api[_-]?key)["']? ?[=:] ?["']?"""
_SECRET_PREFIX = "AKIA|ASIA|AIza|gh[opsu]_|sk-|[sp]k_(?:live|test)_|xox[abp]-"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Supported country codes, grouped by IBAN length.
_IBAN_COUNTRIES = {
    16: "BE",
    18: "DK FI NL",
    20: "AT LU",
    21: "CH",
    22: "DE GB IE",
    24: "CZ ES RO SE",
    25: "PT",
    26: "TR",
    27: "FR GR IT",
    28: "HU PL",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

EMAIL = EntityType(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    tail=r"\.\p{L}+",
)
SECRET = EntityType(
    "secret",
    rf"""{_SECRET_LABEL}(?:(?<=["'])[^\s"']{{6,}}+|(?=[A-Za-z_/+-]*+\d)[\w/+-]{{8,}}+)"""
    rf"|(?:{_SECRET_PREFIX})[\w-]{{16,}}+"
    r"|(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,}+",
    head=f"(?:{_SECRET_LABEL})?(?:{_SECRET_PREFIX})?",
)
BANK_ACCOUNT = EntityType("bank_account", rf"(?=[A-Z][A-Z]\d)(?:{_IBAN}){WORD_END}")
CARD = EntityType(
    "card", r"(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
)
IP_ADDRESS = EntityType(
    "ip_address", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
)
SOCIAL_SECURITY = EntityType("social_security", r"\d{3}-\d{2}-\d{4}(?!\d)")
PHONE = EntityType(
    "phone",
    r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14})(?!\d)",
    head=r"(?:\+[17]|\+\d\d)?",
)
# A name can span particles and initials, but stops before a title or another entity.
_NEXT_NAME = (
    rf"(?: (?:{_PARTICLE}|(?:\p{{Lu}}\.)++)(?= ))*+"
    rf" (?!{TITLE}{NAME_WORD}|{EMAIL.pattern}|{SECRET.pattern}){NAME_WORD}"
)
PERSON = EntityType(
    "person",
    rf"(?=\p{{Lu}})(?:{TITLE}|{_GIVEN} ){NAME_WORD}(?:{_NEXT_NAME})*+",
    head=f"(?:{TITLE})?(?:(?:{_GIVEN}|{_PARTICLE})$)?",
    # Gendered surname suffixes.
    tail="(?:(?<=..)(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|ος|ου|ης|η))?",
)

# In priority order: if several types match at the same position, the first takes precedence.
ENTITY_TYPES = (
    EMAIL,
    SECRET,
    BANK_ACCOUNT,
    CARD,
    IP_ADDRESS,
    SOCIAL_SECURITY,
    PHONE,
    PERSON,
)
ANY_ENTITY_PATTERN = (
    f"{WORD_START}(?:{'|'.join(kind.pattern for kind in ENTITY_TYPES)})"
)
