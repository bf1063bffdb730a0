"""Format-preserving pseudonyms for personal data in texts.

Every validated number or date is encrypted within its own format by a keyed
Feistel permutation: a card number becomes another valid card number, a date
another date. Equal values get equal pseudonyms everywhere, so documents stay
linked, and only the key can reverse them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from functools import lru_cache
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

FINDER = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9_.+-]*\w@(?=[A-Za-z0-9-]+\.[A-Za-z0-9]))"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))"
    r"|(?P<date>(?<![\w-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<!\w)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))", re.ASCII)


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` reverses it.

    A Feistel network over pairs of digits in base ceil(sqrt(size)), repeated
    until the result is below ``size``.
    """
    base = isqrt(max(size - 1, 0)) + 1
    width = (base.bit_length() + 7) // 8 + 8
    turns = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    while True:
        left, right = divmod(value, base)
        for turn in turns:
            half = left if back else right
            text = f"{tweak}:{size}:{turn}:{half}".encode()
            noise, block = b"", 0
            while len(noise) < width:
                noise += hashlib.blake2b(text + b":%d" % block, key=key).digest()
                block += 1
            shift = int.from_bytes(noise[:width], "big")
            left, right = ((right - shift) % base, left) if back else (right, (left + shift) % base)
        value = left * base + right
        if value < size:
            return value


def luhn(digits: str) -> int:
    """The check digit that makes ``digits`` followed by it valid."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def dialable(digits: str) -> bool:
    """Whether neither the area code nor the exchange code of a ten-digit phone number starts with 0 or 1."""
    return digits[0] > "1" and digits[3] > "1"


def _fill(shape: str, digits: str) -> str:
    """Put ``digits`` in place of those of ``shape``, keeping its punctuation."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _letters(text: str, key: bytes, back: bool) -> str:
    """Permute ASCII letters and digits within their kind and leave other characters in place."""
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c)
            for c in text]
    value = 0
    for c, s in zip(text, sets):
        value = value * len(s) + s.index(c)
    value, out = permute(value, prod(map(len, sets)), key, "text", back), []
    for s in reversed(sets):
        value, at = divmod(value, len(s))
        out.append(s[at])
    return "".join(reversed(out))


def _numbers(kind: str, text: str, key: bytes, back: bool) -> str | None:
    """The pseudonym of a phone, card, social security or network number, or None if it isn't valid."""
    digits = re.sub(r"\D", "", text)
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "card":
        if luhn(digits[:-1]) != int(digits[-1]):
            return None
        body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind, back)).zfill(len(digits) - 1)
        return _fill(text, body + str(luhn(body)))
    if kind == "ssn":
        area, group, serial = map(int, text.split("-"))
        if not 0 < area < 900 or area == 666 or not group or not serial:
            return None
        areas = [a for a in range(1, 900) if a != 666]
        value = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, kind, back)
        value, serial = divmod(value, 9999)
        area, group = divmod(value, 99)
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"
    # Repeating the permutation until the number is as valid as before keeps it one within each of the two groups.
    body = digits[-10:]
    valid = dialable(body)
    while True:
        body = str(permute(int(body), 10 ** 10, key, kind, back)).zfill(10)
        if dialable(body) == valid:
            return _fill(text, digits[:-10] + body)


def _dates(text: str, key: bytes, back: bool) -> str | None:
    shape = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[5]}%Y"
    try:
        day = dt.datetime.strptime(text, shape).date().toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back)
    return dt.date.fromordinal(FIRST_DAY + new).strftime(shape)


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of one value of ``kind``, or None if the value isn't valid; ``back`` reverses it."""
    if kind == "email":
        return _letters(text[:-1], key, back) + "@"
    return _dates(text, key, back) if kind == "date" else _numbers(kind, text, key, back)


def replace(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with all valid personal data replaced, and the number of replacements."""
    count = 0

    def swap(match: re.Match) -> str:
        nonlocal count
        new = pseudonym(match.lastgroup, match.group(), key, back)
        count += new is not None
        return match.group() if new is None else new

    return FINDER.sub(swap, text), count


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``text`` with pseudonyms, and ``n_replaced``.

    Card numbers pass the Luhn check before and after; addresses, dates and
    social security numbers keep their format and stay valid; mail addresses
    keep their domain. Phone numbers that can be dialled become others that
    can, and those that cannot, which may be mistyped, become others that
    cannot. Other numbers that fail validation stay as they
    are, as do null texts. Repeated rows give repeated results.
    """
    def run(batches):
        for batch in batches:
            rows = [(None, 0) if text is None else replace(text, key) for text in batch.column(1).to_pylist()]
            texts, counts = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()),
                                              pa.array(counts, pa.int64())], ["id", "text", "n_replaced"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text string, n_replaced bigint"
    return rows.mapInArrow(run, schema).withColumnsRenamed({"id": id_col, "text": text_col})
