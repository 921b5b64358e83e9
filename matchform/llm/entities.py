"""PII entity kinds, with their detection rules and surrogate generators.

All spellings of an entity share one canonical value, such as the digits of a phone number.
A surrogate is generated for that value, then formatted to match each mention.
"""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import dropwhile
from random import Random
from typing import NamedTuple

from matchform.llm.names import FEMALE, GIVEN_NAMES, MALE, SCRIPTS, TITLES, script_name

# Number of collisions between expansions of the sample space, for the kinds that support it.
_ATTEMPTS_PER_SPACE = 8


class Mention(NamedTuple):
    """An entity's span in a text, as code point offsets with an exclusive end."""

    start: int
    end: int
    kind: str
    value: str


@cache
def _get_alphabet(character: str) -> str:
    """Return a character's valid substitutes: digits, or letters of the same script and case."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    properties = unicodedata.category(character), script_name(character)
    candidates = (
        c for c in block if (unicodedata.category(c), script_name(c)) == properties
    )
    return "".join(c for c in candidates if c.upper().lower() == c.lower()) or character


def _randomize_chars(value: str, rng: Random) -> str:
    return "".join(rng.choice(_get_alphabet(character)) for character in value)


class EntityKind:
    """Base entity kind. By default, replaces letters and digits and preserves punctuation."""

    pattern = ""

    def canonical(self, raw: str) -> str | None:
        """Return the canonical value of a match, or None if it fails validation."""
        return "".join(filter(str.isalnum, raw))

    def draw(self, value: str, rng: Random, expansion: int) -> str:
        """Generate a surrogate for the value. `expansion` requests a larger sample space."""
        return _randomize_chars(value, rng)

    def dress(self, raw: str, surrogate: str) -> str:
        """Format the surrogate like the mention, keeping any prefix before the canonical part."""
        remaining = list(surrogate)
        reversed_chars = [
            remaining.pop() if remaining and c.isalnum() else c for c in reversed(raw)
        ]
        return "".join(reversed(reversed_chars))


class _CaseInsensitiveKind(EntityKind):
    """An entity kind whose spellings differ only in case."""

    def canonical(self, raw):
        return raw.lower()

    def dress(self, raw, surrogate):
        if raw.isupper():
            return surrogate.upper()
        template = raw.ljust(len(surrogate))
        return "".join(
            c.upper() if ref.isupper() else c for c, ref in zip(surrogate, template)
        )


class _Email(_CaseInsensitiveKind):
    pattern = r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}"

    def draw(self, value, rng, expansion):
        prefix, _, top_level_domain = value.rpartition(".")
        return f"{_randomize_chars('x' * expansion + prefix, rng)}.{top_level_domain}"


class _Card(EntityKind):
    pattern = (
        r"(?<!\d\.)\b(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b"
    )

    @staticmethod
    def _check_digit(payload: str) -> str:
        """Compute the Luhn check digit."""
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    def canonical(self, raw):
        digits = super().canonical(raw)
        # Long numbers that start with 0 or 1 are serial numbers or timestamps.
        is_card = digits[0] not in "01" and digits[-1] == self._check_digit(digits[:-1])
        return digits if is_card else None

    def draw(self, value, rng, expansion):
        payload = value[:2] + _randomize_chars(value[2:-1], rng)
        return payload + self._check_digit(payload)


class _Iban(EntityKind):
    pattern = r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)\b"

    @staticmethod
    def _complete(country: str, account: str) -> str:
        number = "".join(
            str(int(character, 36)) for character in f"{account}{country}00"
        )
        return f"{country}{98 - int(number) % 97:02}{account}"

    def canonical(self, raw):
        iban = super().canonical(raw)
        return iban if iban == self._complete(iban[:2], iban[4:]) else None

    def draw(self, value, rng, expansion):
        return self._complete(value[:2], _randomize_chars(value[4:], rng))


class _SocialSecurityNumber(EntityKind):
    pattern = r"(?<![\w-])\d{3}-\d\d-\d{4}\b(?!-\d)"

    def draw(self, value, rng, expansion):
        return (
            f"{rng.randint(1, 665):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
        )


class _Phone(EntityKind):
    """North American numbers and numbers prefixed with a country code, which is preserved."""

    pattern = (
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})\b"
    )
    _COUNTRY = re.compile(
        r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)(?:\W*\(0\))?|1(?=(?:\D*\d){10})|"
    )

    def canonical(self, raw):
        digits = super().canonical(raw[self._COUNTRY.match(raw).end() :])
        return digits if len(digits) >= 7 else None

    def draw(self, value, rng, expansion):
        # Area codes and exchange codes never start with 0 or 1.
        return "".join(
            str(rng.randint(2 * (i in (0, 3)), 9)) for i in range(len(value))
        )


class _Ipv4(_CaseInsensitiveKind):
    pattern = r"(?<!\d\.)\b(?:\d{1,3}\.){3}\d{1,3}\b(?!\.\d)"

    def canonical(self, raw):
        octets = list(map(int, raw.split(".")))
        return ".".join(map(str, octets)) if max(octets) < 256 else None

    def draw(self, value, rng, expansion):
        # Preserve digit counts unless expanded, and keep the first octet below the multicast range.
        new_octets = (
            (
                rng.randint(1, max_value)
                if expansion
                else rng.randint(
                    10 ** (len(octet) - 1), min(10 ** len(octet) - 1, max_value)
                )
            )
            for octet, max_value in zip(
                value.split("."), (223, 255, 255, 254), strict=True
            )
        )
        return ".".join(map(str, new_octets))


class _Ipv6(_CaseInsensitiveKind):
    pattern = r"(?<![\w:])[\da-fA-F]{4}(?:::?[\da-fA-F]{1,4}){2,7}\b(?!:\w)"

    def canonical(self, raw):
        try:
            return ipaddress.IPv6Address(raw).compressed
        except ValueError:
            return None

    def draw(self, value, rng, expansion):
        return re.sub("[^0:]", lambda _: rng.choice("123456789abcdef"), value)

    def dress(self, raw, surrogate):
        address = ipaddress.IPv6Address(surrogate)
        formatted = address.exploded if len(raw) == len(address.exploded) else surrogate
        return formatted.upper() if raw.isupper() else formatted


class _Name(_CaseInsensitiveKind):
    """A given name with a known gender, or a family name whose suffix may indicate gender."""

    def __init__(self, gender: str | None):
        self._gender = gender

    def draw(self, value, rng, expansion):
        script = SCRIPTS.get(script_name(value[0]))
        if script is None:
            return _randomize_chars(value + value[-1] * expansion, rng)
        if self._gender is None:
            suffixes = script.family_endings[
                script.gender_by_ending(value, is_given=False)
            ]
        elif value in GIVEN_NAMES and not expansion:
            return rng.choice(script.given_names[self._gender].split()).lower()
        else:
            suffixes = script.given_endings[self._gender]
        return script.coin(rng, 1 + expansion + (len(value) > 5), suffixes)

    def dress(self, raw, surrogate):
        return surrogate.upper() if raw.isupper() else surrogate.capitalize()


# Order matters: when two patterns match at the same position, the earlier kind takes precedence.
KINDS = {
    "email": _Email(),
    "iban": _Iban(),
    "card": _Card(),
    "ssn": _SocialSecurityNumber(),
    "ipv4": _Ipv4(),
    "ipv6": _Ipv6(),
    "phone": _Phone(),
    "female_name": _Name(FEMALE),
    "male_name": _Name(MALE),
    "family_name": _Name(None),
}


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """Generate a canonical surrogate that can only be linked to the value using `key`."""
    rng = Random(hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256"))
    return KINDS[kind].draw(value, rng, attempt // _ATTEMPTS_PER_SPACE)


class EntityDetector:
    """Detects non-overlapping entity mentions in a text, ordered by position.

    A person's name is detected as a title or known given name followed by capitalised words. Each
    part of the name is then also matched on its own, anywhere in the same text.
    """

    _CODE = re.compile(
        "|".join(
            f"(?P<{name}>{kind.pattern})"
            for name, kind in KINDS.items()
            if kind.pattern
        )
    )
    _WORD = re.compile(
        r"[^\W\d_a-z](?:['’](?![a-z]))?[^\W\d_]+(?:-[^\W\d_a-z][^\W\d_]+)*"
    )

    def __init__(self, given_names: Mapping[str, str] = GIVEN_NAMES):
        self._genders = {
            name.capitalize(): gender for name, gender in given_names.items()
        }

    @property
    def name_cue(self) -> str:
        """A prefilter regex that matches every text containing a detectable person name."""
        return "|".join(f"{re.escape(word)}[ .]" for word in [*self._genders, *TITLES])

    def mentions(self, text: str, detect_names: bool = True) -> list[Mention]:
        selected, last_end = [], 0
        candidates = [*self._codes(text), *(self._names(text) if detect_names else ())]
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if mention.start >= last_end:
                selected.append(mention)
                last_end = mention.end
        return selected

    def _codes(self, text: str) -> Iterator[Mention]:
        for line in re.finditer(r"^[^\n\d@:]*+[\d@:].*", text, re.MULTILINE):
            position = line.start()
            while match := self._CODE.search(text, position, line.end()):
                value = KINDS[match.lastgroup].canonical(match.group())
                if value is not None:
                    yield Mention(*match.span(), match.lastgroup, value)
                position = match.start() + 1 if value is None else match.end()

    def _names(self, text: str) -> Iterator[Mention]:
        capitalised = [
            word
            for word in self._WORD.finditer(text)
            if word.group()[0].isupper()
            and not text[word.start() - 1 : word.start()].isalnum()
        ]
        kind_by_name, phrase = {}, []
        for word, next_word in zip(capitalised, [*capitalised[1:], None]):
            phrase.append(word.group())
            separator = text[word.end() : next_word.start()] if next_word else ""
            if separator != " " and not (separator == ". " and word.group() in TITLES):
                for name, kind in self._person(phrase):
                    kind_by_name.setdefault(name.lower(), kind)
                phrase = []
        for word in capitalised:
            if (value := word.group().lower()) in kind_by_name:
                yield Mention(*word.span(), kind_by_name[value], value)

    def _person(self, words: list[str]) -> Iterator[tuple[str, str]]:
        """Yield `(name, kind)` pairs from consecutive capitalised words."""
        words = list(
            dropwhile(
                lambda word: word not in TITLES and word not in self._genders, words
            )
        )
        titles = [word for word in words if word in TITLES]
        names = [word for word in words if word not in TITLES][:3]
        if len(names) < (1 if titles else 2):
            return
        for name in names[:-1]:
            script = SCRIPTS.get(script_name(name[0]), SCRIPTS["LATIN"])
            hints = (
                self._genders.get(name),
                *map(TITLES.get, titles),
                self._genders.get(names[0]),
            )
            gender = next(
                filter(None, hints), script.gender_by_ending(name, is_given=True)
            )
            yield name, f"{gender}_name"
        gender = self._genders.get(names[-1])
        yield names[-1], f"{gender or 'family'}_name"
