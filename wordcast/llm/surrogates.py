"""Keyed surrogates for PII that preserve its type, format, script and gender.

An *entity* is a PII type plus a normalized value, without the casing and separators of any particular mention. Its
surrogate is seeded from the entity's HMAC, so it is the same in every task and cannot be reversed without the key.
"""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from random import Random

from wordcast.llm.entities import GIVEN_NAMES, KEY_PREFIX, iban_remainder, luhn_sum

# After this many consecutive collisions a format is treated as exhausted, and the surrogate may exceed the
# original's length.
ATTEMPTS_PER_LENGTH = 8

_FORMATTED_KINDS = ("card", "iban", "mac", "phone", "ssn")
# Classes of interchangeable letters: the vowels and the consonants of the Latin, Cyrillic and Greek scripts.
_LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Gendered suffixes of given names and surnames in the Latin, Cyrillic and Greek scripts.
_GENDERED_SUFFIX_PATTERN = r"(?<=..)(?:[oe]va?|sk[aiy]|dóttir|son|ine|ette|[ao]|[ое]ва?|ина?|ск(?:ая|ий)|[ая]|[οόηήαά]ς?|ο[υύ])$"


def normalize_entity(kind: str, mention: str) -> str:
    if kind in _FORMATTED_KINDS:
        return (
            "".join(filter(str.isalnum, mention))
            .lower()
            .removeprefix(_optional_prefix(kind, mention))
        )
    return mention if kind == "secret" else mention.lower()


def match_mention_format(kind: str, mention: str, value: str) -> str:
    """Format `value` with the separators and casing of `mention`."""
    if kind == "secret":
        return value
    if kind in _FORMATTED_KINDS:
        chars = iter(_optional_prefix(kind, mention) + value)
        value = "".join(
            next(chars) if char.isalnum() else char for char in mention
        ) + "".join(chars)
    return "".join(
        char.upper() if mention[i : i + 1].isupper() else char
        for i, char in enumerate(value)
    )


def hmac_digest(key: bytes, *parts: object) -> bytes:
    return hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256")


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity. Increment `attempt` to retry after a collision."""
    rng = Random(hmac_digest(key, kind, value, attempt))
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def scramble(text: str, letter_classes: tuple[str, ...] = _LETTER_CLASSES) -> str:
        pad_char = next(filter(str.isalnum, reversed(text)), "0")
        return "".join(
            _random_char_like(char, rng, letter_classes)
            for char in text + pad_char * extra_length
        )

    match kind:
        case "given_name":
            # Rotate a keyed shuffle of the name list, so the mapping is one-to-one and no name maps to itself.
            names = next(names for names in GIVEN_NAMES.values() if value in names)
            shuffled_names = Random(hmac_digest(key, kind, names[0])).sample(
                names, len(names)
            )
            return shuffled_names[shuffled_names.index(value) - 1]
        case "name":
            stem = re.sub(_GENDERED_SUFFIX_PATTERN, "", value, count=1)
            return scramble(stem) + value[len(stem) :]
        case "email":
            local_part, _, host = value.rpartition("@")
            domain, _, tld = host.rpartition(".")
            return f"{scramble(local_part)}@{surrogate(key, 'domain', domain, 0)}.{tld}"
        case "secret":
            body = re.sub(f"^(?:{KEY_PREFIX})", "", value)
            letters = (
                "abcdef"
                if set(body) <= set(string.hexdigits + "-")
                else string.ascii_lowercase
            )
            return value[: len(value) - len(body)] + scramble(body, (letters,))
        case "card":
            body = value[0] + scramble(value[1:-1])
            return body + str(-luhn_sum(body + "0") % 10)
        case "iban":
            account = scramble(value[4:], (string.ascii_lowercase,))
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "ssn":
            return f"{rng.randint(1, 665):03d}{rng.randint(1, 99):02d}{scramble(value[5:])}"
        case "phone":
            # The last seven digits are the subscriber number; the prefix only identifies a country and region.
            return value[:-7] + scramble(value[-7:])
        case "ipv4":
            octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
            return ".".join(
                str(rng.choice(range(256) if extra_length else octet_ranges[len(n)]))
                for n in value.split(".")
            )
        case "ipv6" | "mac":
            return re.sub(r"\w", lambda _: rng.choice(string.hexdigits[:16]), value)
        case _:
            return scramble(value)


def _optional_prefix(kind: str, mention: str) -> str:
    """Return the optional leading 1 of a North American phone number, or an empty string if there is none."""
    return (
        "1" if kind == "phone" and re.fullmatch(r"\+?1(?:\D*\d){10}", mention) else ""
    )


def _random_char_like(char: str, rng: Random, letter_classes: tuple[str, ...]) -> str:
    """Replace a digit or letter with a random one of the same script and case. Other characters are unchanged."""
    if char.isdecimal():
        return chr(ord(char) - int(char) + rng.randrange(10))
    if not char.isalpha():
        return char
    base_letter = unicodedata.normalize("NFD", char.casefold())[0]
    for letters in letter_classes:
        if base_letter in letters:
            return rng.choice(letters.upper() if char.isupper() else letters)
    nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return rng.choice(
        [
            other
            for other in nearby_chars
            if _script_and_case(other) == _script_and_case(char)
        ]
    )


def _script_and_case(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)
