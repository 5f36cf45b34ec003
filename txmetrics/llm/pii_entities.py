"""PII entity patterns and the column expressions that detect them in text."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GivenNames = Mapping[str, Sequence[str]]

# Common given names, pooled by script and gender. Replacements come from the same pool.
GIVEN_NAMES: GivenNames = {
    "latin female": """Alice Amanda Angela Anna Barbara Camille Carmen Claire Claudia Elizabeth
        Emily Emma Fatima Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía
        Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie
        Susan""".split(),
    "latin male": """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François George
        Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew
        Michael Miguel Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William
        """.split(),
    "cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    "greek female": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    "greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Character ranges for Latin, Greek and Cyrillic letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆΈ-ώЀ-ҁҊ-ԯ"
_START = f"(?<![{LETTERS}0-9])"
_END = f"(?![{LETTERS}0-9])"
_UPPER = rf"[\p{{Lu}}&&[{LETTERS}]]"
_LOWER = rf"[\p{{Ll}}&&[{LETTERS}]]"
_NAME = (
    f"{_UPPER}(?:['’]{_UPPER})?{_LOWER}{{1,30}}+(?:-?{_UPPER}{_LOWER}{{1,30}}+){{0,2}}"
)
_SHORT_TITLE = "(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)"
_TITLE = rf"(?:{_SHORT_TITLE}\.?|Miss|Herr|Frau|Madame|Monsieur|Señora?)"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"

# IBAN length by country code.
_IBAN_LENGTHS = dict(
    AT=20,
    BE=16,
    CH=21,
    DE=22,
    ES=24,
    FR=27,
    GB=22,
    GR=27,
    IE=22,
    IT=27,
    NL=18,
    PL=28,
    PT=25,
    SE=24,
)
_IBAN = "|".join(
    f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for country, length in _IBAN_LENGTHS.items()
)

# Street types in English, French, German and Spanish.
_ENGLISH_STREET_TYPES = "Avenue|Boulevard|Lane|Road|Street"
_FRENCH_STREET_TYPES = "[Aa]venue|[Bb]oulevard|[Rr]ue"
_GERMAN_STREET_TYPES = "allee|gasse|strasse|straße"
_SPANISH_STREET_TYPES = "Avenida|Calle|Paseo|Plaza"
_STREET_PREPOSITION = "(?: (?:de la|del|des|de|du))?"
_STREET_NAME = (
    f"{_NAME}(?: (?!(?:{_SPANISH_STREET_TYPES}) ){_NAME}(?<!{_GERMAN_STREET_TYPES}))?"
)
# Matches the street type in a lowercased address.
STREET_TYPE_PATTERN = rf"(?<!\S)(?i:{_ENGLISH_STREET_TYPES}|{_FRENCH_STREET_TYPES}|{_SPANISH_STREET_TYPES}){_STREET_PREPOSITION}(?!\S)|(?:{_GERMAN_STREET_TYPES})(?= )"


class Format(NamedTuple):
    """Regexes for one entity format: a prefix to preserve (`lead`) and the `value` to replace."""

    kind: str
    lead: str
    value: str


# The first matching format takes precedence. Card check digits are not validated, because a
# mistyped number still leaks most of the real one.
FORMATS = (
    Format(
        "email",
        "",
        rf"[{LETTERS}0-9][{LETTERS}0-9._%+-]{{0,255}}+@"
        rf"(?:[{LETTERS}0-9-]{{1,63}}+\.){{1,8}}[{LETTERS}]{{2,24}}",
    ),
    Format(
        "secret",
        """(?i:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?""",
        "(?=[A-Za-z+/_!@#$%^&*-]{0,200}+[0-9])[A-Za-z0-9+/_!@#$%^&*-]{8,}+",
    ),
    Format("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    Format("secret", "gh[opsu]_|sk-|sk_live_|xox[bp]-", "[A-Za-z0-9_-]{20,}+"),
    Format(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    ),
    Format("phone", r"\+[0-9]{1,3}[ .-]", r"\(?[0-9](?:[ ()-]{0,2}[0-9]){6,11}"),
    Format("phone", r"\+[0-9]{1,3}?", "[0-9]{8,10}"),
    Format("card", "", "[0-9]{15,16}|[3-6][0-9]{12,18}"),
    Format("card", "", "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"),
    Format("national_id", "", "[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    Format("ip", r"(?<![0-9]\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])"),
    Format(
        "ip",
        "",
        "(?=[A-Fa-f:]{0,38}+[0-9])[23Ff][0-9A-Fa-f]{3}"
        f"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    ),
    Format("iban", "", f"(?=[A-Z]{{2}}[0-9])(?:{_IBAN})"),
    Format(
        "address",
        "",
        f"[1-9][0-9]{{0,4}}+(?: {_STREET_NAME} (?:{_ENGLISH_STREET_TYPES})|,? (?:{_FRENCH_STREET_TYPES}){_STREET_PREPOSITION} {_STREET_NAME})",
    ),
    Format(
        "address",
        "",
        f"(?:(?:{_SPANISH_STREET_TYPES}){_STREET_PREPOSITION} {_STREET_NAME},?|{_UPPER}{_LOWER}{{2,30}}(?:{_GERMAN_STREET_TYPES}))"
        " [1-9][0-9]{0,2}",
    ),
)

# Every format match contains one of these markers, and every person name a mid-sentence capital.
# Both prefilters are much cheaper than the full patterns, which then only run on matching lines.
_FORMAT_PREFILTER = "[0-9@_A-](?:(?<!A)|[KS]IA)"
_PERSON_PREFILTER = rf" \p{{Lu}}(?<=\p{{L}} .|{_SHORT_TITLE}\. .)"


def extract_person_names(text: Column, given_names: GivenNames) -> Column:
    """Extract the words of person names as extra regex alternatives for `mention_pattern`.

    A person is detected as a title followed by a name, or a known given name followed by another
    capitalised word. Each name word then matches anywhere in that text, even alone or in uppercase.
    """
    given_name_pattern = (
        "|".join(rf"\Q{name}\E" for pool in given_names.values() for name in pool)
        or "(?!)"
    )
    capitalised_pair_lookahead = r"(?=(\p{Lu}\p{L}{1,30}+)\.? (?!\1\b)\p{Lu})"
    full_name_pattern = (
        rf"(?:{given_name_pattern})(?: (?:{given_name_pattern})| {_UPPER}\.)? {_NAME}"
    )
    person_pattern = rf"(?=\p{{Lu}}){_START}{capitalised_pair_lookahead}(?:{_TITLE} (?:{full_name_pattern}|{_NAME})|{full_name_pattern})"
    candidate_text = _filter_lines(text, _PERSON_PREFILTER)
    matched_names = F.array_join(
        F.regexp_extract_all(candidate_text, F.lit(person_pattern + _END), 0), " "
    )
    name_words = F.array_distinct(
        F.regexp_extract_all(matched_names, F.lit(f"{_START}(?!{_TITLE} ){_NAME}"), 0)
    )
    return F.array_join(
        F.transform(name_words, lambda x: F.format_string("|%s|%s", x, F.upper(x))), ""
    )


def mention_pattern(name_alternatives: Column) -> Column:
    """Build a regex that matches any of `FORMATS` or the text's `name_alternatives`."""
    formats = "|".join(f"(?:{prefix})(?:{value})" for _, prefix, value in FORMATS)
    return F.concat(
        F.lit(f"{_START}(?:{formats}"), name_alternatives, F.lit(f"){_END}")
    )


def extract_mentions(text: Column, name_alternatives: Column) -> Column:
    """Return all matches of `mention_pattern` in the text. Matches never span lines."""
    candidate_text = F.when(
        name_alternatives == "", _filter_lines(text, _FORMAT_PREFILTER)
    ).otherwise(text)
    return F.regexp_extract_all(candidate_text, mention_pattern(name_alternatives), 0)


def classify_mention(mention: Column) -> Column:
    """Return a struct of the mention's `kind` and the trailing `value` to replace."""
    branches = []
    for kind, prefix, value in FORMATS:
        anchored_pattern = rf"\A(?:{prefix})({value})\z"
        fields = F.lit(kind).alias("kind"), F.regexp_extract(
            mention, anchored_pattern, 1
        ).alias("value")
        branches.append(F.when(mention.rlike(anchored_pattern), F.struct(*fields)))
    return F.coalesce(
        *branches, F.struct(F.lit("name").alias("kind"), mention.alias("value"))
    )


def _filter_lines(text: Column, pattern: str) -> Column:
    return F.array_join(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(pattern)), "\n"
    )
