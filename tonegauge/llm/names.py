"""Reference data and patterns for personal names, by script and gender."""

import unicodedata

# Common given names that are not also ordinary words. Used for both name detection and replacement.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary
        Monika Nancy Olivia Patricia Priya Sandra Sarah Sophie Susan Ursula""".split(),
    (
        "LATIN",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David
        François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Matthew Michael
        Miguel Mohammed Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "CYRILLIC",
        "female",
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна
        Юлия""".split(),
    (
        "CYRILLIC",
        "male",
    ): """Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр
        Сергей""".split(),
    (
        "GREEK",
        "female",
    ): "Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Ευαγγελία Ιωάννα Μαρία Χριστίνα".split(),
    (
        "GREEK",
        "male",
    ): """Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης
        Χρήστος""".split(),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta".split()

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "My name is",
    "Mein Name ist",
    "Ich heiße",
    "Je m'appelle",
    "Me llamo",
    "Меня зовут",
    "Ονομάζομαι",
)

# Name particles, which are left unchanged when a name is replaced.
PARTICLES = "al bin da de del della den der des di dos du la le ten ter van von".split()

# Gendered name suffixes as (male, female) pairs.
GENDERED_ENDINGS = (
    ("ский", "ская"),
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ович", "овна"),
    ("евич", "евна"),
    ("й", "я"),
    ("", "а"),
    ("ski", "ska"),
    ("ov", "ova"),
    ("o", "a"),
    ("όπουλος", "οπούλου"),
    ("άκης", "άκη"),
    ("ος", "ου"),
    ("ης", "η"),
    ("ας", "α"),
)

# Vowels and consonants used to generate synthetic words in each script.
VOWELS_AND_CONSONANTS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуя", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιουω", "βγδζθκλμνπρτφχ"),
}

POOL_BY_NAME = {name: pool for pool in GIVEN_NAMES.values() for name in pool}

NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+\b"
# Separator before each word of a name: a space, then optional initials and particles.
NAME_SEPARATOR_PATTERN = (
    rf" (?:\p{{Lu}}\. ?){{0,3}}+(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}+"
)

_ENDINGS = [ending for pair in GENDERED_ENDINGS for ending in pair]


def get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def stem_length(surname: str) -> int:
    """Return the length of a surname without its gendered suffix. Male and female forms share this stem."""
    return len(surname) - max(
        map(len, filter(surname[2:].endswith, _ENDINGS)), default=0
    )


def is_neutral_stem(stem: str) -> bool:
    """Return whether a stem has no gendered suffix and never reduces to a shorter stem when one is appended."""
    return all(stem_length(stem + ending) >= len(stem) for ending in ("", *_ENDINGS))
