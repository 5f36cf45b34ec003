"""Column expressions that generate keyed, format-preserving surrogates for PII.

An entity's `identity` is its value normalised for the separators and case that vary between
mentions. One surrogate is generated per identity and then formatted to match each mention.
"""

import hashlib
import hmac
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmetrics.llm.pii_entities import STREET_TYPE_PATTERN, GivenNames

# After this many collisions, treat the format's value space as exhausted and lengthen surrogates.
ATTEMPTS_IN_FORMAT = 6

_NUMERIC_KINDS = ("phone", "card", "national_id")

# Pairs of (character class, replacement alphabet). Vowels map to vowels so that names remain
# pronounceable in their script.
Alphabets = Sequence[tuple[str, str]]
_PHONETIC_ALPHABETS: Alphabets = (
    ("[0-9]", digits),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    ("[a-zß-ɏ]", "bcdfghklmnprstvz"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    ("[ΐ-ώ]", "βγδζθκλμνπρτφχ"),
    ("[аеёиоуыэюяєії]", "аеиоу"),
    ("[а-ԯ]", "бвгдзклмнпрстф"),
)
_HEX_ALPHABETS: Alphabets = (("[0-9a-f]", "0123456789abcdef"),)
_ALPHANUMERIC_ALPHABETS: Alphabets = (
    ("[0-9]", digits),
    ("[a-z]", ascii_lowercase),
    ("[A-Z]", ascii_uppercase),
)

# Gendered name suffixes and the top-level domains of email addresses are preserved.
_GENDER_SUFFIX = (
    "(?<=..)(?:sk[ai]|ov[aá]?|[ao]|[ое]ва?|ина?|ая|ий|[ая]|[οηα]ς|ου|[ηα])$"
)
_TOP_LEVEL_DOMAIN = r"\.[^.]+$"


def canonical_identity(kind: Column, value: Column) -> Column:
    """Normalise a value to the canonical form shared by all mentions of the entity."""
    return (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace(value, "[^0-9]", ""))
        .when(kind == "iban", F.regexp_replace(value, " ", ""))
        .when(kind == "secret", value)
        .otherwise(F.lower(value))
    )


def build_given_name_mapping(given_names: GivenNames, key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name pool: one-to-one, with no name mapped to itself."""
    name_mapping = {}
    for pool in given_names.values():
        names = sorted(
            {name.lower() for name in pool} - name_mapping.keys(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(names) > 1:
            name_mapping.update(zip(names, names[1:] + names[:1]))
    return name_mapping


def keyed_seed(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`, keyed with the SHA-256 digest of `key`."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surrogate from `seed` with the same kind, script and format as `identity`."""
    n_extensions = max(attempt + 1 - ATTEMPTS_IN_FORMAT, 0)
    leading_chars = F.regexp_extract(identity, r"[\p{L}0-9]{1,2}", 0)
    template = F.concat(F.repeat(leading_chars, n_extensions), identity)
    suffix = (
        F.when(kind == "name", F.regexp_extract(identity, _GENDER_SUFFIX, 0))
        .when(kind == "email", F.regexp_extract(identity, _TOP_LEVEL_DOMAIN, 0))
        .otherwise("")
    )
    phonetic_stem = _scramble(
        F.left(template, F.length(template) - F.length(suffix)),
        seed,
        _PHONETIC_ALPHABETS,
    )
    tail = _scramble(F.substr(template, F.lit(2)), seed, _ALPHANUMERIC_ALPHABETS)
    same_network_payload = F.concat(template.substr(1, 1), F.substr(tail, F.lit(2)))
    is_hexadecimal = identity.rlike("^[0-9]*[a-f][0-9a-f]*$")
    return (
        F.when(
            kind == "ip",
            (
                _generate_reserved_ipv6(seed)
                if n_extensions
                else _generate_ip_address(identity, seed)
            ),
        )
        .when(
            kind == "iban",
            _generate_iban(F.concat(identity, F.lit("0" * n_extensions)), seed),
        )
        .when(kind == "address", _generate_street_address(template, seed))
        .when(kind == "card", _append_luhn_digit(same_network_payload))
        .when(
            kind.isin(*_NUMERIC_KINDS),
            F.concat((_seeded_index(seed, -1, 7) + 2).cast("string"), tail),
        )
        .when(
            (kind == "secret") & is_hexadecimal,
            _scramble(template, seed, _HEX_ALPHABETS),
        )
        .when(kind == "secret", _scramble(template, seed, _ALPHANUMERIC_ALPHABETS))
        .otherwise(F.concat(phonetic_stem, suffix))
    )


def apply_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators and capitalisation of the original `value` to the surrogate."""
    capitalised = F.zip_with(
        _characters(surrogate),
        _characters(value),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(
            kind.isin(*_NUMERIC_KINDS),
            interleave(F.split(value, "[0-9]"), _characters(surrogate)),
        )
        .when(
            kind == "iban", interleave(F.split(value, "[^ ]"), _characters(surrogate))
        )
        .when(kind.isin("secret", "ip"), surrogate)
        .when(value == F.upper(value), F.upper(surrogate))
        .otherwise(F.array_join(capitalised, ""))
    )


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with `segments`."""
    return F.array_join(
        F.zip_with(
            segments, insertions, lambda segment, x: F.concat_ws("", segment, x)
        ),
        "",
    )


def _characters(text: Column) -> Column:
    return F.split(text, "")


def _seeded_index(seed: Column, place: Column | int, choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(place)), F.lit(choices)).cast("int")


def _scramble(text: Column, seed: Column, alphabets: Alphabets) -> Column:
    def replace_character(character: Column, place: Column) -> Column:
        branches = []
        for char_class, alphabet in alphabets:
            replacement = F.substring(
                F.lit(alphabet), _seeded_index(seed, place, len(alphabet)) + 1, 1
            )
            branches.append(F.when(character.rlike(char_class), replacement))
        return F.coalesce(*branches, character)

    return F.array_join(F.transform(_characters(text), replace_character), "")


def _append_luhn_digit(number: Column) -> Column:
    """Append the Luhn check digit."""

    def compute_luhn_term(character: Column, place: Column) -> Column:
        digit = character.cast("int")
        return (
            F.when(place % 2 == 1, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    terms = F.transform(_characters(F.reverse(number)), compute_luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(account: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country and format, and valid check digits (ISO 7064, mod 97-10)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    country = account.substr(1, 2)
    bban = _scramble(F.substr(account, F.lit(5)), seed, _ALPHANUMERIC_ALPHABETS)
    remainder = F.aggregate(
        _characters(F.concat(bban, country, F.lit("00"))), F.lit(0), update_remainder
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, bban)


def _generate_street_address(address: Column, seed: Column) -> Column:
    """Generate a new street name and house number, preserving the street type."""

    def scramble_part(part: Column, place: Column) -> Column:
        return _scramble(part, F.concat_ws(":", seed, place), _PHONETIC_ALPHABETS)

    parts = F.transform(F.split(address, STREET_TYPE_PATTERN), scramble_part)
    scrambled = interleave(
        parts, F.regexp_extract_all(address, F.lit(STREET_TYPE_PATTERN), 0)
    )
    return F.regexp_replace(scrambled, "(?<![0-9])0", "1")


def _generate_ip_address(address: Column, seed: Column) -> Column:
    """Generate an IP address. IPv6 keeps its first hextet, which marks it as public or local."""
    ipv6 = F.concat(
        address.substr(1, 4), _scramble(address.substr(5, 64), seed, _HEX_ALPHABETS)
    )
    return F.when(address.contains(":"), ipv6).otherwise(_generate_ipv4(address, seed))


def _generate_ipv4(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address, preserving the number of digits in each octet."""

    def replace_octet(octet: Column, place: Column) -> Column:
        min_value = F.element_at(F.lit([1, 10, 100]), F.length(octet))
        n_values = F.element_at(F.lit([9, 90, 155]), F.length(octet))
        return (min_value + _seeded_index(seed, place, n_values)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _generate_reserved_ipv6(seed: Column) -> Column:
    """Generate an IPv6 address in the range reserved for documentation."""
    return F.concat_ws(
        ":", F.lit("2001:db8:"), *(seed.substr(start, 4) for start in (1, 5, 9, 13))
    )
