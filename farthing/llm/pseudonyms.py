"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's checks are replaced by other valid
values of the same format. The replacement is a keyed permutation (a Feistel
network) of the format's values: it needs no table, never maps two values to
one, and gives equal values equal pseudonyms in all documents, so records stay
linked. Without the key it can't be undone.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import re
import secrets
from bisect import bisect_left
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Environment variable with the secret that pseudonyms depend on.
KEY_VARIABLE = "FARTHING_PSEUDONYM_KEY"
ROUNDS = 10
FIRST_YEAR, LAST_YEAR = 1900, 2099

#: Country codes of phone numbers that have one or two digits; all others have three.
SHORT_CODES = ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
               "81 82 84 86 90 91 92 93 94 95 98").split()

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(countries.split())})\d\d(?:\ ?[A-Z0-9]){{{n - 4}}}\b" for n, countries in IBAN_LENGTHS.items())
#: A phone number behind the country code. It may have single digits between separators.
_NUMBER = r"\d(?:[ .-]?\d){3,11}(?!\d)"

#: Characters of the name in an address: besides ASCII, Latin, Greek and Cyrillic letters.
_NAME = r"\w.+%\-À-ÖØ-öø-ɏͰ-ӿ"

FORMATS = re.compile(
    rf"""
      (?P<email>(?<![{_NAME}])[{_NAME}]{{1,64}}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}})
    | (?P<secret>(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{{0,3}}[:=]\s{{0,3}}["']?[A-Za-z0-9_+/=-]{{8,}})
    | (?P<iban>\b(?=[A-Z]{{2}}\d\d)(?:{_IBAN}|[A-Z]{{2}}\d\d(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?\b))
    | (?P<ip>(?<![\w.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.?\d))
    | (?P<iso>(?<![\d-])\d{{4}}-\d\d-\d\d(?![\d-]))
    | (?P<day>(?<![\d./-])\d\d?(?P<sep>[./-])\d\d?(?P=sep)\d{{4}}(?![\d/-]))
    | (?P<ssn>(?<![\d-])\d{{3}}-\d\d-\d{{4}}(?![\d-]))
    | (?P<card>(?<!\d)(?:\d{{4}}(?P<four>[ -])\d{{4}}(?P=four)\d{{4}}(?P=four)\d{{4}}|\d{{4}}(?P<six>[ -])\d{{6}}(?P=six)\d{{5}}|\d{{13,19}})(?!\d))
    | (?P<phone>(?<![\w+])\+1[ .-]?\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\d)|(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?(?:{_NUMBER}(?<![ .]\d)|{_NUMBER}))
    | (?P<local>(?<![\w(])\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}(?!\d)|(?<![\d.-])\d{{3}}(?P<three>[.-])\d{{3}}(?P=three)\d{{4}}(?![\d-]))
    """,
    re.VERBOSE | re.ASCII,
)
#: Every format has a digit with punctuation, or a run of digits, or one of these marks.
_MAYBE = re.compile(r"@|\d\D{0,2}\d|[:=]", re.ASCII)


def permuted(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the integers 0 to ``size`` - 1.

    The value is written as two digits of a mixed base close to the root of
    ``size``; each round shifts one digit by a keyed hash of the other. Results
    beyond ``size`` are permuted again, which ends inside it.
    """
    low = math.isqrt(size - 1) + 1
    high = -(-size // low)
    while True:
        a, b = divmod(value, low)
        for i in range(ROUNDS):
            seen = hashlib.blake2b(f"{tweak}|{size}|{i}|{a if i % 2 else b}".encode(), key=key, digest_size=32).digest()
            if i % 2:
                b = (b + int.from_bytes(seen, "big")) % low
            else:
                a = (a + int.from_bytes(seen, "big")) % high
        value = a * low + b
        if value < size:
            return value


@functools.cache
def days_like(late: bool) -> list[int]:
    """All days of the years 1900 to 2099 after the 12th of a month, or up to it, as ordinals."""
    first, last = date(FIRST_YEAR, 1, 1).toordinal(), date(LAST_YEAR, 12, 31).toordinal()
    return [d for d in range(first, last + 1) if (date.fromordinal(d).day > 12) == late]


def country_code(digits: str) -> str:
    """The country code that an international phone number starts with."""
    return next((code for code in SHORT_CODES if digits.startswith(code)), digits[:3])


def luhn_digit(digits: str) -> str:
    """The check digit that payment card numbers put behind ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def refilled(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced by ``characters``, in order; the rest stays."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in pattern)


class Pseudonymizer:
    """Replaces personal data in texts under one secret key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def digits(self, digits: str, kind: str) -> str:
        """Another number of as many digits."""
        return str(permuted(int(digits), 10 ** len(digits), self.key, kind)).zfill(len(digits)) if digits else ""

    def characters(self, text: str, kind: str) -> str:
        """Another text with a digit for each digit and a letter of the same case for each ASCII letter.

        Hexadecimal numbers stay hexadecimal.
        """
        if len(text) >= 8 and re.fullmatch("[0-9a-f]+", text):
            return f"{permuted(int(text, 16), 16 ** len(text), self.key, f'{kind}|hex'):0{len(text)}x}"
        sizes = [10 if c in "0123456789" else 26 if c.isascii() and c.isalpha() else 1 for c in text]
        value = 0
        for c, size in zip(text, sizes):
            value = value * size + (int(c) if size == 10 else ord(c.lower()) - 97 if size == 26 else 0)
        value, out = permuted(value, max(1, math.prod(sizes)), self.key, f"{kind}|{sizes}"), []
        for c, size in zip(reversed(text), reversed(sizes)):
            value, at = divmod(value, size)
            out.append(c if size == 1 else str(at) if size == 10 else chr((65 if c.isupper() else 97) + at))
        return "".join(reversed(out))

    def day(self, year: int, month: int, day: int) -> date | None:
        """Another day of the years 1900 to 2099, or None if this is none of them.

        Days after the 12th stay after the 12th, so a date whose text shows the
        order of day and month still shows it, and no two texts become one.
        """
        try:
            at = date(year, month, day).toordinal()
        except ValueError:
            return None
        if not FIRST_YEAR <= year <= LAST_YEAR:
            return None
        days = days_like(day > 12)
        return date.fromordinal(days[permuted(bisect_left(days, at), len(days), self.key, "day")])

    def replace(self, found: re.Match[str]) -> str:
        """The pseudonym of a match of ``FORMATS``; the match itself if it fails its format's checks."""
        kind, text = found.lastgroup, found[0]
        plain = "".join(filter(str.isalnum, text))
        if kind == "email":
            name, _, host = text.partition("@")
            return f"{self.characters(name, kind)}@{host}"
        if kind == "secret":
            value = re.search(r"[\w+/=-]+$", text)[0].lstrip("=")
            return text[:len(text) - len(value)] + self.characters(value, kind)
        if kind == "iban":
            country, check, account = plain[:2], plain[2:4], plain[4:]
            if not 15 <= len(plain) <= 34 or iban_check(country, account) != check:
                return text
            account = self.characters(account, kind + country)
            return refilled(text, country + iban_check(country, account) + account)
        if kind == "ip":
            octets = [int(x) for x in text.split(".")]
            if max(octets) > 255:
                return text
            return ".".join(map(str, permuted(int.from_bytes(bytes(octets), "big"), 1 << 32, self.key, kind).to_bytes(4, "big")))
        if kind == "iso":
            new = self.day(*map(int, text.split("-")))
            return new.isoformat() if new else text
        if kind == "day":
            sep = found["sep"]
            first, second, year = map(int, text.split(sep))
            american = sep == "/" and second > 12
            new = self.day(year, first, second) if american else self.day(year, second, first)
            if not new:
                return text
            order = (new.month, new.day) if american else (new.day, new.month)
            return f"{order[0]:02d}{sep}{order[1]:02d}{sep}{new.year}"
        if kind == "ssn":
            area, group, serial = text.split("-")
            if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
                return text
            # areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999
            value = ((int(area) - 1 - (int(area) > 666)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
            value, serial = divmod(permuted(value, 898 * 99 * 9999, self.key, kind), 9999)
            area, group = divmod(value, 99)
            return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"
        if kind == "card":
            if luhn_digit(plain[:-1]) != plain[-1]:
                return text
            body = plain[0] + self.digits(plain[1:-1], kind + plain[0])
            return refilled(text, body + luhn_digit(body))
        if kind == "phone":
            if not 8 <= len(plain) <= 15:
                return text
            code = country_code(plain)
            return refilled(text, code + self.digits(plain[len(code):], kind + code))
        return refilled(text, self.digits(plain, "phone1"))  # a North American number without its country code

    def text(self, text: str) -> tuple[str, int]:
        """``text`` with pseudonyms, and how many values were replaced."""
        if not _MAYBE.search(text):
            return text, 0
        count = 0

        def replace(found: re.Match[str]) -> str:
            nonlocal count
            new = self.replace(found)
            count += new != found[0]
            return new

        return FORMATS.sub(replace, text), count


def pseudonymize(text: Column, key: bytes) -> Column:
    """Struct of ``text`` with pseudonyms and ``n_replaced`` (long) for a text column.

    E-mail names, secrets after a label such as ``token =``, IBANs, IPv4
    addresses, dates, US social security numbers, payment card numbers and
    phone numbers are replaced if they pass their checks. Everything else stays
    as it is; NULL stays NULL with 0 replaced.
    """

    @F.arrow_udf("text string, n_replaced long")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pseudonyms = Pseudonymizer(key)
        for texts in batches:
            rows = [(None, 0) if (t := x.as_py()) is None else pseudonyms.text(t) for x in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
                names=["text", "n_replaced"])

    return replaced.asNondeterministic()(text)  # else the optimizer may run it once for each field


def secret_key() -> bytes:
    """The key from the environment, or a new random one, whose pseudonyms link the documents of one run only."""
    given = os.environ.get(KEY_VARIABLE)
    return given.encode() if given else secrets.token_bytes(32)


def pseudonymize_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data: doc_id, text, n_replaced."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", pseudonymize(F.col("text"), secret_key()).alias("new")).select("doc_id", "new.*")
