"""Detecting personal data in texts, with built-in functions only.

A *mention* is a stretch of text. Its *identity* is what is left when case and layout are taken
away, so that all ways of writing one entity have the same.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

GivenNames = Mapping[str, Sequence[str]]

# Common given names, in lower case, by script and by the gender that they usually go with.
GIVEN_NAMES: GivenNames = {
    "latin feminine": """alice amanda ana anna barbara camille carmen charlotte chloé claire elena
        elizabeth emily emma fatima hannah isabel jane jennifer jessica julia karen laura linda lisa
        lucía maria marie maría mary monika nancy olivia patricia petra priya sabine sarah sophie
        susan""".split(),
    "latin masculine": """ahmed andrew antonio bob carlos charles daniel david diego françois george
        hans jacques james javier john jorge joseph josé juan jürgen klaus louis luis matthew
        michael miguel mohammed nicolas pablo paul pedro peter pierre richard robert stefan thomas
        william wolfgang""".split(),
    "latin neutral": "alex andrea casey dominique jamie jean kim robin sam sasha".split(),
    "cyrillic feminine": "анна дарья екатерина елена ирина мария наталья ольга светлана".split(),
    "cyrillic masculine": "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    "greek feminine": "αγγελική βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    "greek masculine": "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
# Forms of address in English, German, French, Spanish, Russian and Greek.
TITLES = """Mr Mrs Ms Mx Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta
    господин госпожа κύριος κυρία""".split()

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
INTERNATIONAL_PHONE = r"\+\d(?:[ .()-]{0,2}\d){7,14}"
NAME_WORD = r"\p{Lu}(?:\p{Ll}{0,2}['’]?\p{Lu})?\p{Ll}{1,40}(?:-\p{Lu}\p{Ll}{1,40})?"
# The first pattern that matches wins. Every repeat is bounded, so no text takes quadratic time.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)",
    "phone": f"{NORTH_AMERICAN_PHONE}|{INTERNATIONAL_PHONE}",
}
# Kinds whose spaces and punctuation are only layout.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")
KINDS = (*PATTERNS, "given_name", "surname")


def flatten_given_names(given_names: GivenNames) -> list[str]:
    """The names of all groups. A name in two groups, or alone in its group, is an error."""
    names = [name for group in given_names.values() for name in group]
    if len(set(names)) < len(names) or any(
        len(group) < 2 for group in given_names.values()
    ):
        raise ValueError(
            "given names must be distinct, and each group needs at least two"
        )
    return names


def extract_name_words(text: Column, given_names: GivenNames) -> Column:
    """The distinct words of the personal names in a text.

    A name is one or two capitalised words after a title or after a known given name.
    """
    titles = "|".join(TITLES)
    given = "|".join(
        rf"\Q{name.title()}\E" for name in flatten_given_names(given_names)
    )
    starts_like_one = r"(?=\p{L}{2,20}+\.? \p{Lu})"
    lead = rf"(?:(?:(?:{titles})\.? ){{1,3}}|(?=(?:{given}) {NAME_WORD}))"
    name = rf"((?:(?:{given}) )?{NAME_WORD}(?: {NAME_WORD})?)"
    found = regexp_extract_all(
        text, lit(WORD_START + starts_like_one + lead + name + WORD_END)
    )
    words = flatten(transform(found, lambda each: split(each, "[ -]")))
    return array_except(words, lit(TITLES))


def mention_pattern(names: Column) -> Column:
    """A text's own pattern: all fixed formats, and each of its `name_words` wherever it recurs."""
    numbers = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "email")
    formats = rf"{WORD_START}(?:{PATTERNS['email']}|(?=[\d(+A-Z])(?:{numbers})"
    recurring = concat(lit(r"|(?=\p{Lu})(?iu:"), array_join(names, "|"), lit(")"))
    return concat_ws(
        "", lit(formats), when(size(names) > 0, recurring), lit(f"){WORD_END}")
    )


def classify_mention(mention: Column, given_names: GivenNames) -> Column:
    """Which of `KINDS` a mention is."""
    formats = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    ]
    given = when(lower(mention).isin(flatten_given_names(given_names)), "given_name")
    return coalesce(*formats, given, lit("surname"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """A mention in lower case and without layout. A national phone number gets the country 1."""
    bare = regexp_replace(lower(mention), "[^0-9a-z]", "")
    is_national = (kind == "phone") & (length(bare) == 10) & ~mention.startswith("+")
    return (
        when(is_national, concat(lit("1"), bare))
        .when(kind.isin(*GROUPED_KINDS), bare)
        .otherwise(lower(mention))
    )


def format_like_mention(
    mention: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Another identity in the case and layout of a mention."""
    gaps = split(mention, "[0-9A-Z]")
    unwritten = length(identity) - (size(gaps) - 1)
    fill = split(upper(substr(surrogate, unwritten + 1)), "")
    regrouped = zip_with(gaps, fill, lambda gap, char: concat_ws("", gap, char))
    recased = zip_with(
        split(mention, ""),
        split(surrogate, ""),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return array_join(when(kind.isin(*GROUPED_KINDS), regrouped).otherwise(recased), "")
