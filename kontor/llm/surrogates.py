"""Surrogates for personal data: keyed replacements of the same kind and format."""

from __future__ import annotations

import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOWELS = ("aeiouy", "àáâãäåèéêëìíîïòóôõöùúûü", "аеиоуыэюя", "αεηιουω")
CONSONANTS = ("bcdfghjklmnpqrstvwxz", "бвгджзклмнпрстфхцчшщ", "βγδζθκλμνξπρστφχψ")
GIVEN_NAMES = {
    "female": (("Anna", "Maria", "Laura", "Sophie", "Claire", "Emma", "Julia", "Elena", "Carmen", "Lucia",
                "Mary", "Susan", "Linda", "Sarah", "Alice", "Helga", "Ingrid", "Petra", "Chloe", "Ines"),
               ("Анна", "Мария", "Елена", "Ольга", "Ирина", "Наталья", "Татьяна", "Светлана")),
    "male": (("John", "Peter", "Paul", "Thomas", "Michael", "Daniel", "Carlos", "Jose", "Luis", "Pablo",
              "Pierre", "Jean", "Louis", "Hans", "Karl", "Stefan", "James", "Robert", "David", "Hugo"),
             ("Иван", "Пётр", "Сергей", "Андрей", "Алексей", "Дмитрий", "Николай", "Павел")),
}
TITLES = ("Mrs|Ms|Frau|Madame|Mme|Mlle|Señora|Sra|госпожа|г-жа|Mr|Herr|Monsieur|Señor|Sr|господин|г-н"
          "|Dr|Prof|Professor")

HEX_DIGITS = "0123456789abcdef"
WORD = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
SECRET = re.compile(r"""(?i)\b(?:token|secret|passw(?:or)?d|api[ _-]?key|access[ _-]?key|private[ _-]?key)\b"""
                    r"""\s*[=:]\s*["']?(?P<value>(?<=["'])[^\s"']{6,}(?=["'])|[A-Za-z0-9+/_-]{12,}={0,2}"""
                    r"""|(?=[A-Za-z_-]*\d)[A-Za-z0-9+/_-]{6,})""")
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
ADDRESS = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)")
HEX_ADDRESS = re.compile(r"(?<![\w:.])(?=[\da-fA-F:]*\d)(?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{0,4}(?![\w:.]*[\w:])")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)")
NUMBER = re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)")
# Numbers in a row, with 13 digits or more from where it starts.
NUMBERS = re.compile(r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?:[ -]\d++)*+")
PHONE = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])"
                   r"|(?<![\w.])\+\d(?:[ .-]?\d){7,13}(?![\w-])|(?<![\w.])0\d(?:[ .-]\d\d){4}(?![\w-])")
SOCIAL = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
PERSON = re.compile(rf"(?<!\w)(?:{TITLES})\.?[  ](?P<value>{WORD}(?: {WORD}){{0,2}})")
# Endings that carry the gender of a family name stay as they are.
GENDERED_END = re.compile(r"(?:ова|ева|ина|ская|ов|ев|ин|ский)$")


class KeyedCycle:
    """A keyed order of all whole numbers below ``size`` in one closed cycle.

    Mapping each number to the next one of the cycle gives different numbers different
    images and changes every number. The order is a Feistel network over a power of four;
    images that lie outside ``size`` are skipped, so none is used twice.
    """

    def __init__(self, key: bytes, size: int) -> None:
        self.key, self.size = key, size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)
        self.mask = (1 << self.half) - 1

    def _round(self, number: int, value: int) -> int:
        data = number.to_bytes(1, "big") + value.to_bytes((self.half + 7) // 8, "big")
        out = hashlib.shake_256(self.key + data).digest((self.half + 7) // 8)
        return int.from_bytes(out, "big") & self.mask

    def next(self, value: int) -> int:
        left, right = value >> self.half, value & self.mask
        for i in range(6):
            left, right = right, left ^ self._round(i, right)
        place = left << self.half | right
        while True:
            place = (place + 1) & ((1 << 2 * self.half) - 1)
            left, right = place >> self.half, place & self.mask
            for i in reversed(range(6)):
                left, right = right ^ self._round(i, left), left
            image = left << self.half | right
            if image < self.size:
                return image


@functools.lru_cache(maxsize=4096)
def _alphabet(letter: str) -> str:
    """The letters that may replace ``letter``: same script, case and sound class."""
    for letters in ("0123456789", *VOWELS, *CONSONANTS):
        if letter in letters:
            return letters
        if letter.lower() in letters:
            return letters.upper()
    if not letter.isalnum():
        return letter
    start = ord(letter) & ~63
    same = [chr(c) for c in range(start, start + 64) if chr(c).isalnum()
            and (chr(c).isupper(), chr(c).islower()) == (letter.isupper(), letter.islower())]
    return "".join(same)


class Surrogates:
    """Replaces values of each kind by others of the same format, one to one per key."""

    def __init__(self, key: str) -> None:
        self.key = hashlib.sha256(key.encode()).digest()

    def _cycle(self, value: int, size: int, *about: str) -> int:
        key = self.key + hashlib.sha256("\0".join(about).encode()).digest()
        return KeyedCycle(key, size).next(value) if size > 1 else value

    def text(self, value: str, kind: str, alphabet: Callable[[str], str] = _alphabet) -> str:
        """Every letter and digit changes within its alphabet, all others stay."""
        alphabets = [alphabet(c) for c in value]
        number, size = 0, 1
        for letter, letters in zip(value, alphabets):
            number, size = number * len(letters) + letters.index(letter), size * len(letters)
        number, out = self._cycle(number, size, kind, *alphabets), []
        for letters in reversed(alphabets):
            number, at = divmod(number, len(letters))
            out.append(letters[at])
        return "".join(reversed(out))

    def email(self, value: str) -> str:
        """Local part and domain change, the top-level domain stays; case is ignored."""
        local, _, domain = value.lower().partition("@")
        name, _, top = domain.rpartition(".")
        new = f"{self.text(local, 'mailbox')}@{self.text(name, 'domain')}.{top}"
        return new.upper() if value.isupper() else new

    def secret(self, value: str) -> str:
        for digits in (HEX_DIGITS, HEX_DIGITS.upper()):
            if all(c in digits for c in value):
                return self.text(value, "secret", lambda c: digits)
        return self.text(value, "secret")

    def address(self, value: str) -> str:
        parts = [int(p) for p in value.split(".")]
        number = self._cycle(int.from_bytes(bytes(parts), "big"), 2**32, "address")
        return ".".join(map(str, number.to_bytes(4, "big")))

    def hex_address(self, value: str) -> str:
        """Every digit changes, the groups stay."""
        return self.text(value, "hex address", lambda c: next((d for d in (HEX_DIGITS, HEX_DIGITS.upper()) if c in d), c))

    def account(self, value: str) -> str:
        """Country and format stay, and the check digits fit the new number."""
        letters = value.replace(" ", "")
        new = self.text(letters[4:], "account", lambda c: "0123456789" if c.isdigit() else _alphabet(c))
        left = iter(f"{letters[:2]}{98 - account_remainder(letters[:2] + '00' + new):02}{new}")
        return "".join(c if c == " " else next(left) for c in value)

    def card(self, value: str) -> str:
        """The first digit stays and the last one is the check digit of the others."""
        digits = re.sub(r"\D", "", value)
        new = digits[0] + self.text(digits[1:-1], "card")
        return _in_format(value, new + str(-luhn_sum(new + "0") % 10))

    def phone(self, value: str) -> str:
        """All digits after the country code or a first 0 change, however the number is written."""
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d|0|", value)[0]
        new = self.text(re.sub(r"\D", "", value[len(code):]), "phone")
        while not code and new[0] == "0":  # would be taken for a number with a first 0
            new = self.text(new, "phone")
        return code + _in_format(value[len(code):], new)

    def social(self, value: str) -> str:
        return self.text(value, "social")

    def person(self, word: str) -> str:
        """One word of a person's name; a known given name gives one of the same gender."""
        for names in (names for lists in GIVEN_NAMES.values() for names in lists):
            if word in names:
                return names[self._cycle(names.index(word), len(names), "given", names[0])]
        end = GENDERED_END.search(word)
        stem = word[:end.start()] if end else word
        new = self.text(stem, "name") + word[len(stem):]
        # A given name is taken by another given name: go on to the next free one.
        while any(new in names for lists in GIVEN_NAMES.values() for names in lists):
            new = self.text(new[:len(stem)], "name") + word[len(stem):]
        return new


def luhn_sum(digits: str) -> int:
    """Weighted digit sum of a card number; a multiple of ten when it is valid."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def account_remainder(account: str) -> int:
    """An account number modulo 97, with its country and check digits last and letters as
    numbers from 10 on; 1 when it is valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _is_hex_address(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _in_format(value: str, digits: str) -> str:
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), value)


def _is_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return (digits[0] in "3456" or "2221" <= digits[:4] <= "2720") and luhn_sum(digits) % 10 == 0


def find_cards(text: str) -> list[tuple[int, int]]:
    """Spans of card numbers, also where an expiry date, a check code or other numbers
    stand beside them.

    In a row of numbers, a card is one number or several with the same separator, of which
    only the last may have fewer than four digits: small numbers in a table make no card.
    Where more than one length fits, 16 digits come first.
    """
    cards = []
    for row in NUMBERS.finditer(text):
        numbers = [m.span() for m in re.finditer(r"\d+", row[0])]
        if re.match(r"\w|\.\d", text[row.end():row.end() + 2]):  # the last one is part of something else
            numbers.pop()
        at = 0
        while at < len(numbers):
            first, lengths, digits = numbers[at][0], [], 0
            for i, (start, end) in enumerate(numbers[at:at + 19], at):
                digits += end - start
                if digits > 19 or i > at and row[0][start - 1] != row[0][numbers[at][1]]:
                    break
                if digits >= 13:
                    lengths.append((digits != 16, -digits, i))
                if end - start < 4:
                    break
            last = next((i for *_, i in sorted(lengths) if _is_card(row[0][first:numbers[i][1]])), None)
            if last is not None:
                cards.append((row.start() + first, row.start() + numbers[last][1]))
                at = last
            at += 1
    return cards


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of personal data, without overlaps, in order."""
    found: list[tuple[int, int, str]] = []
    if "=" in text or ":" in text:
        found += [(*m.span("value"), "secret") for m in SECRET.finditer(text)]
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
    if re.search(r"\d", text):
        found += [(*m.span(), "address") for m in ADDRESS.finditer(text)
                  if all(int(p) < 256 and (p == "0" or p[0] != "0") for p in m[0].split("."))]
        found += [(*m.span(), "hex_address") for m in HEX_ADDRESS.finditer(text) if _is_hex_address(m[0])]
        found += [(*m.span(), "account") for m in ACCOUNT.finditer(text)
                  if account_remainder(m[0].replace(" ", "")) == 1]
        cards = find_cards(text)
        found += [(*span, "card") for span in cards]
        # Letters in place of the cards keep other numbers from reaching into them.
        ends = [0, *(end for _, end in cards)]
        rest = "".join(text[end:a] + "x" * (b - a) for end, (a, b) in zip(ends, cards)) + text[ends[-1]:]
        found += [(*m.span(), "card") for m in NUMBER.finditer(rest) if _is_card(m[0])]
        found += [(*m.span(), "phone") for m in PHONE.finditer(rest)]
        found += [(*m.span(), "social") for m in SOCIAL.finditer(rest)]
    words = set()
    for match in PERSON.finditer(text):
        for word in re.finditer(WORD, match["value"]):
            if not word[0][0].isupper():
                break
            words.add(word[0])
    if words:  # later mentions without a title are the same person
        each = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(words)))})(?!\w)")
        found += [(*m.span(), "person") for m in each.finditer(text)]
    kept, end = [], 0
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[str]]:
    """The text with its personal data replaced, and the kinds replaced, in order."""
    parts, kinds, end = [], [], 0
    for start, stop, kind in find_entities(text):
        parts += [text[end:start], getattr(surrogates, kind)(text[start:stop])]
        kinds.append(kind)
        end = stop
    return "".join([*parts, text[end:]]), kinds


def with_surrogates(docs: DataFrame, key: str, text: str = "text",
                    result: str | None = None) -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced.

    E-mail and IP addresses, phone, card, bank account and social security numbers, secrets
    after a keyword, and names after a title get surrogates that depend on ``key`` and the value
    only: the same person or number has the same surrogate in all documents, different
    ones stay different, and format, script, gender and check digits are kept. No table of
    values exists, so nothing is shuffled and a lost task can run again on its own.

    ``result`` names a column for the kinds replaced; without it only the text changes. A
    null text stays null, and all other columns, whatever their names, stay as they are.
    """
    @F.arrow_udf("struct<text: string, kinds: array<string>>")
    def replaced(texts: pa.Array) -> pa.Array:
        surrogates = Surrogates(key)
        rows = [(None, None) if t is None else replace_entities(t, surrogates) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()),
             pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["text", "kinds"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       replaced(F.col(f"`{text}`")).alias("new"))
    columns: Sequence = [F.col("new.text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return rows.select(*columns, *([F.col("new.kinds").alias(result)] if result else []))
