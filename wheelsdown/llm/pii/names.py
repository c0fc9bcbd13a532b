"""Patterns for detecting person names, and the mapping from given names to their surrogates."""

import hmac
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

GivenNames = Mapping[str, Sequence[str]]

# Common given names by gender, excluding those that are also ordinary words. Pass larger lists for better recall.
GIVEN_NAMES: GivenNames = {
    "female": (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María "
        "Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Petra Priya Rachel Sabine Sandra Sarah Sophie Susan "
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη Βασιλική Ελένη Μαρία Σοφία "
        "אסתר מרים רבקה רחל زينب عائشة فاطمة مريم अनीता दीपिका प्रिया सुनीता"
    ).split(),
    "male": (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward François "
        "George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel "
        "Mohammed Nicolas Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang "
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей Γεώργιος Δημήτριος Ιωάννης Νικόλαος "
        "אברהם יוסף יעקב משה أحمد خالد محمد يوسف अमित राजेश राहुल सुरेश"
    ).split(),
}

# Honorifics that precede a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
CASELESS_TITLES = "מר גברת السيد السيدة الدكتور الدكتورة श्री श्रीमती सुश्री".split()

# Slavic and Greek surname suffixes that indicate gender, and so are preserved in surrogates.
GENDERED_ENDING = (
    "(?<=..)(?:[oe]va?|ová|sk[aiy]|skaya|[оеё]ва?|ина?|ский|ская|ος|ης|ας|ου|η)$"
)

CAPITALIZED = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
# Letters and vowel marks of Hebrew, Arabic and Devanagari, which separate words with spaces but have no letter case.
CASELESS_LETTER = r"[\u05B0-\u05BC\u05D0-\u05EA\u0621-\u0652\u0671-\u06D3\u0900-\u0963]"
CASELESS_WORD = f"{CASELESS_LETTER}{{2,30}}+"
NAME_WORD = f"{CAPITALIZED}|{CASELESS_WORD}"


def build_person_pattern(given_names: GivenNames) -> str:
    """Build a regex alternation that matches titles or a known given name, followed by further name words.

    Caseless scripts have no capitalization to mark where a name ends. In those scripts a title is required, and the
    match ends with the first word that is not a known given name.
    """
    title = rf"(?:{'|'.join(TITLES)})\.? "
    given = f"(?:{'|'.join(map(re.escape, list_given_names(given_names))) or '(?!)'}) "
    title_prefix = f"(?:{title}){{1,3}}+(?:{CAPITALIZED} )?"
    cased = rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}})(?:{title_prefix}|(?:{given}){{1,3}})(?:\p{{Lu}}\. )?{CAPITALIZED}"
    caseless = f"(?={CASELESS_LETTER})(?:(?:{'|'.join(CASELESS_TITLES)}) ){{1,3}}+(?:{given}){{0,3}}{CASELESS_WORD}"
    return f"{cased}|{caseless}"


def list_given_names(given_names: GivenNames) -> list[str]:
    """Return the given names of all genders as a flat list."""
    return [name for names in given_names.values() for name in names]


def build_name_rotation(given_names: GivenNames, key: str) -> dict[str, str]:
    """Map each lowercase given name to its surrogate: the next name of the same gender and script in HMAC order.

    The rotation is one-to-one and never maps a name to itself. A name listed under several genders is rotated among
    names with the same set of genders.
    """
    genders_by_name: dict[str, set[str]] = defaultdict(set)
    for gender, names in given_names.items():
        for name in names:
            genders_by_name[name.lower()].add(gender)
    groups: dict[tuple, list[str]] = defaultdict(list)
    for name in _sort_by_hmac(genders_by_name, key):
        script = unicodedata.name(name[0]).split()[0]
        groups[frozenset(genders_by_name[name]), script].append(name)

    singletons = [group[0] for group in groups.values() if len(group) == 1]
    if singletons:
        raise ValueError(
            f"no other given name has the gender and script of: {', '.join(sorted(singletons))}"
        )
    return {
        group[i - 1]: name for group in groups.values() for i, name in enumerate(group)
    }


def _sort_by_hmac(names: Iterable[str], key: str) -> list[str]:
    return sorted(
        names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
    )
