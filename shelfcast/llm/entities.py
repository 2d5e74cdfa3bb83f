"""PII definitions: a Java regex for each entity type, and word lists for person names."""

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Olivia Patricia Petra Priya Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph Juan "
        "Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}
# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
# Surname suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ová ova ov eva ev ska ski dóttir ова ов ева ев ина ин ская ский ου ος ης".split()
)
# Vowels and consonants for each script, plus digits. A character is replaced by one from the same class.
CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуя",
    "бвгдзклмнпрстфхчш",
    "αεηιου",
    "βγδθκλμνπρστφχ",
    "0123456789",
)

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = r"(?i:(?:[a-z]{1,20}[_-]){0,3}(?:token|secret|password|passwd|api[_-]?key|access[_-]?key))"
_SECRET_VALUE = r"(?=[\w+/=-]{0,64}\d|[\w+/=-]{16})[\w+/=-]{8,}+"

# Prefixes that identify the type of value that follows. They are preserved during replacement.
SECRET_PREFIX = rf"""{_SECRET_NAME}["']?[ \t]{{0,4}}[=:][ \t]{{0,4}}["']?|AKIA|gh[pousr]_|sk-|xox[abp]-"""
COUNTRY_CODE = r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)"

# Earlier patterns take precedence when several match at the same position.
PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": rf"(?:{SECRET_PREFIX}){_SECRET_VALUE}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){1,2}(?: ?\d{4}){2,5}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEX}(?::{_HEX}){{7}}|[23Ff][0-9A-Fa-f]{{3}}(?::{_HEX}){{0,5}}:(?::{_HEX}){{1,6}}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){4,12}"
    ),
}


def whole_word(pattern: str) -> str:
    """Wrap a pattern in word boundaries so it can't match next to a letter, digit or underscore."""
    return f"{_START}(?:{pattern}){_END}"


NAME_WORD = r"\p{Lu}(?:\p{Ll}{1,40}+|['’]\p{Lu}\p{Ll}{1,40}+)(?:\p{Lu}\p{Ll}{1,40}+)?"
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_NAME_PREFIX = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?:{_GIVEN_NAME_PATTERN})[ -](?:\p{{Lu}}\. )?"
# A title or a known given name, followed by up to three capitalised words.
FULL_NAME = rf"(?=\p{{Lu}})(?:{_NAME_PREFIX}){NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
STRUCTURED_PII_PATTERN = "|".join(PATTERNS.values())

_PREFILTER_ALTERNATIVES = (
    r"@[\p{L}\p{N}-]",
    rf"""(?:[=:][ \t]{{0,4}}["']?|AKIA|_(?<=gh._)|-(?<=sk-|xox.-)){_SECRET_VALUE}""",
    r"\d(?:\d[ .-]?\d{4}|\.\d{1,3}\.\d)",
    rf":(?:{_HEX})?:",
    r"\+\d",
    rf"(?=\p{{Lu}}\p{{L}}{{0,40}}+\.?[ -]\p{{Lu}})(?:{_NAME_PREFIX})",
)
# Every match of ``STRUCTURED_PII_PATTERN`` or ``FULL_NAME`` contains a match of this prefilter. It is much cheaper to
# run, because its lookahead rejects spaces and lowercase letters instead of trying every pattern on every word.
PII_PREFILTER_PATTERN = rf"(?=[^ a-z])(?:{'|'.join(_PREFILTER_ALTERNATIVES)})"
