"""Detect PII and secrets in text using regex patterns, checksums, honorifics and a list of given names."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice amanda ana anna barbara camille carmen charlotte claire elena elizabeth emily emma fatima hannah "
        "helen isabel jane jennifer jessica julia karen laura linda lisa lucía maria marie maría mary monika nancy "
        "olivia patricia petra priya sabine sarah sofia sophie susan ursula"
    ).split(),
    ("latin", "male"): (
        "ahmed andreas andrew antonio carlos charles daniel david françois george hans henry jacques james javier "
        "john josé joseph juan jürgen klaus louis luis manuel matthew michael miguel mohammed pablo paul peter "
        "philippe pierre richard robert stefan steven thomas william wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("greek", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta".split()

_KNOWN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)
_NAME_WORD = regex.compile(
    r"(?<!\w)(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]*+)?(?!\w)"
)

# Hints are linear-time prefilters run on a whole batch. The full pattern only runs on texts that match its hint.
_NAME_HINT = rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|\b(?:{'|'.join(TITLES)})\. \p{{Lu}}"
_NUMBER_HINT = r"\p{Nd}[\p{Nd} ().-]{5}"
_COLON_HINT = r":[0-9A-Fa-f]*:"
_SECRET_KEYWORDS = (
    "token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key"
)
_SECRET_ASSIGNMENT = rf"""(?i:(?:{_SECRET_KEYWORDS})["']? ?[:=] ?["']?|bearer )"""
# Access key prefixes used by well-known services.
KEY_PREFIX = r"AKIA|ASIA|AIza|gh[opsur]_|github_pat_|xox[abprs]-|sk_live_|sk-"


class Mention(NamedTuple):
    start: int
    end: int
    kind: str


class _EntityPattern(NamedTuple):
    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], object] = bool


def luhn_sum(number: str) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    digits = [int(char) for char in reversed(number) if char.isdecimal()]
    return sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(text) > 6 and any(map(str.isdigit, text))


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_BASE64 = "[A-Za-z0-9+/=]"
_NO_NUMBER_BEFORE = r"(?<!\d[.,-]?)"
_NO_NUMBER_AFTER = r"(?![.,-]?\d)"

# Listed in priority order: when mentions overlap, the earlier pattern takes precedence.
_ENTITY_PATTERNS = (
    # URL passwords, private key bodies and JSON Web Tokens.
    _EntityPattern("secret", "://[^ /]*@", r"://[^\s/:@]*+:\K[^\s/?#@]++(?=@)"),
    _EntityPattern(
        "secret",
        "PRIVATE KEY-",
        rf"BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----\s*+\K(?:\s*+{_BASE64}{{16,}}+)++(?:\s++{_BASE64}++(?=\s*+-----))?",
    ),
    _EntityPattern(
        "secret", "eyJ", r"(?<![\w-])eyJ\K[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    ),
    _EntityPattern(
        "email",
        "@",
        r"(?<![\w.+-])[.+-]*+\K\w[\w.+-]*+@[\w-]++(?:\.[\w-]+)*\.\p{L}{2,}",
    ),
    _EntityPattern(
        "secret",
        KEY_PREFIX,
        rf"\b(?:{KEY_PREFIX})[A-Za-z0-9_-]{{16,}}",
        regex.compile("[0-9A-Z]").search,
    ),
    _EntityPattern(
        "secret",
        _SECRET_ASSIGNMENT,
        rf"""{_SECRET_ASSIGNMENT}\K(?<=["'])[^\s"']{{6,}}""",
    ),
    _EntityPattern(
        "secret",
        _SECRET_ASSIGNMENT,
        rf"{_SECRET_ASSIGNMENT}\K(?=[\w+/-]*\d)[\w+/=.-]{{7,}}[\w=]",
    ),
    _EntityPattern(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        lambda text: iban_remainder(text) == 1,
    ),
    _EntityPattern(
        "mac", _COLON_HINT, r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?!:?\w)"
    ),
    _EntityPattern(
        "ipv6",
        _COLON_HINT,
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?!\w|\.\d)",
        _is_ipv6,
    ),
    _EntityPattern(
        "ipv4", _NUMBER_HINT, rf"(?<!\d\.?){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
    ),
    _EntityPattern(
        "ssn",
        _NUMBER_HINT,
        rf"{_NO_NUMBER_BEFORE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NO_NUMBER_AFTER}",
    ),
    _EntityPattern(
        "card",
        _NUMBER_HINT,
        rf"(?<!\+){_NO_NUMBER_BEFORE}[2-6][0-9]{{3}}"
        rf"(?:[0-9]{{9,15}}|([ -])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{5}})){_NO_NUMBER_AFTER}",
        # A mistyped 16-digit number fails the Luhn check but can still identify an account.
        lambda text: luhn_sum(text) % 10 == 0
        or (sum(map(str.isdigit, text)) == 16 and text[0] != "2"),
    ),
    _EntityPattern(
        "phone",
        _NUMBER_HINT,
        rf"{_NO_NUMBER_BEFORE}(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+\d{{1,3}}(?:[ .-]?\(\d{{1,4}}\))?(?:[ .-]?\d){{6,12}}"
        rf"|0\d(?:[ .]\d\d){{4}}|0\d{{2,4}}[ /-]\d{{3,4}} ?\d{{3,4}}){_NO_NUMBER_AFTER}",
    ),
)


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions) for each text with a match. Mentions are sorted and do not overlap."""
    hints = {_NAME_HINT, *(entity.hint for entity in _ENTITY_PATTERNS)}
    row_indices = np.flatnonzero(_matches_hint(texts, "|".join(sorted(hints))))
    candidates = texts.take(row_indices)
    hint_masks = {hint: _matches_hint(candidates, hint) for hint in hints}
    for candidate_idx, row_idx in enumerate(row_indices.tolist()):
        text = candidates[candidate_idx].as_py()
        mentions = [
            Mention(*match.span(), entity.kind)
            for entity in _ENTITY_PATTERNS
            if hint_masks[entity.hint][candidate_idx]
            for match in regex.finditer(entity.pattern, text)
            if entity.is_valid(match[0]) and any(map(str.isalnum, match[0]))
        ]
        if hint_masks[_NAME_HINT][candidate_idx]:
            mentions += _find_name_mentions(text)
        if mentions:
            yield row_idx, text, sorted(_drop_overlapping(mentions, len(text)))


def _matches_hint(texts: pa.Array, hint: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, hint)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _drop_overlapping(mentions: list[Mention], text_length: int) -> Iterator[Mention]:
    covered = np.zeros(text_length, bool)
    for mention in mentions:
        if not covered[mention.start : mention.end].any():
            covered[mention.start : mention.end] = True
            yield mention


def _find_name_mentions(text: str) -> list[Mention]:
    """Find words that are part of a full name or follow a title, and their other capitalized or all-caps occurrences."""
    words = list(_NAME_WORD.finditer(text))
    name_tokens = set()
    after_title = False
    for word, next_word in zip(words, words[1:]):
        gap = text[word.end() : next_word.start()]
        is_title = word[0] in TITLES and gap in (" ", ". ")
        is_given_name = (
            after_title or word[0].lower() in _KNOWN_NAMES
        ) and regex.fullmatch(r" (?:\p{Lu}\. )?", gap)
        # In all-caps text, capitalization is not evidence of a name.
        if (
            (is_title or is_given_name)
            and next_word[0] != word[0]
            and not word[0].isupper()
        ):
            name_tokens.update(
                map(str.lower, {word[0], next_word[0]}.difference(TITLES))
            )
        after_title = is_title
    return [
        Mention(
            *word.span(), "given_name" if word[0].lower() in _KNOWN_NAMES else "name"
        )
        for word in words
        if word[0].lower() in name_tokens
    ]
