"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value is read as a whole number within its format, and a keyed Feistel network permutes
the numbers of that format.  So a phone number becomes another phone number, a valid date
another valid date, and a card number another one that passes the Luhn check.  Equal values
get equal pseudonyms in every document, however they are spelled, and only the key leads back.
Numbers that fail the check of their kind are no personal data and stay.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import text_slices

ROUNDS = 8

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

#: Kinds of values in order of precedence where two begin at one place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w]|[.-]\d)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "phone": r"(?<!\w)(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<!\w)\+\d(?:[ -]?\d){7,13}(?!\w)",
    "identity": r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?!\w|[.-]\d)",
    "number": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?!\w|[.-]\d)",
}
#: Calling codes of one and of two digits, by their first digits; all others have three.
_SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_HINT = re.compile(r"[\d@]")


def permuted(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """The image of ``value`` under a keyed permutation of the valid numbers below ``size``.

    The network permutes a power of four; it is applied again until it meets a valid number.
    ``value`` must be valid.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            data = turn.to_bytes(1, "big") + size.to_bytes(64, "big") + right.to_bytes(width, "big")
            drawn = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=min(64, width)).digest(), "big")
            left, right = right, left ^ (drawn & mask)
        value = left << half | right
        if value < size and valid(value):
            return value


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(twice[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _new_digits(text: str, key: bytes, keep: int = 0, valid: Callable[[str], bool] = lambda _: True) -> str | None:
    """``text`` with its digits after the first ``keep`` permuted among valid ones; its other signs stay."""
    digits = "".join(str(int(d)) for d in re.sub(r"\D", "", text))
    head, tail = digits[:keep], digits[keep:]
    if not tail or not valid(digits):
        return None
    image = permuted(int(tail), 10 ** len(tail), key, lambda v: valid(f"{head}{v:0{len(tail)}}"))
    fresh = iter(f"{head}{image:0{len(tail)}}")
    return re.sub(r"\d", lambda _: next(fresh), text)


def identity_valid(digits: str) -> bool:
    """Whether an identity number of three, two and four digits can have been issued."""
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _new_date(text: str, key: bytes) -> str | None:
    parts = re.split(r"([./-])", text)
    year_first = len(parts[0]) == 4
    year, month, day = (int(parts[i]) for i in ((0, 2, 4) if year_first else (4, 2, 0)))
    swapped = month > 12  # month before day
    try:
        at = datetime.date(year, *((day, month) if swapped else (month, day))).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    # A day above 12 in the pseudonym keeps the order of day and month readable.
    new = lambda v: datetime.date.fromordinal(_FIRST_DAY + v)
    fixed = new(at).day > 12
    found = new(permuted(at, _DAYS, key, lambda v: (new(v).day > 12) == fixed))
    order = (found.year, found.month, found.day) if year_first else (found.month, found.day, found.year) if swapped else (found.day, found.month, found.year)
    return "".join(f"{n:0{len(parts[2 * i])}}" + (parts[2 * i + 1] if i < 2 else "") for i, n in enumerate(order))


def _new_address(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(octets), "big"), 2**32, key).to_bytes(4, "big")))


def _new_email(text: str, key: bytes) -> str:
    """Letters of the name become letters of the same case, digits digits."""
    name, at, host = text.partition("@")
    value, size, kinds = 0, 1, []
    for sign in name:
        base, first = (10, "0") if sign.isdecimal() and sign.isascii() else (26, "a" if sign.islower() else "A") if sign.isalpha() else (1, sign)
        # A letter beyond a-z is read by its code, as one of 26.
        value = value * base + (ord(sign) - ord(first)) % base
        size *= base
        kinds.append((base, first))
    value, out = permuted(value, size, key), []
    for base, first in reversed(kinds):
        value, rest = divmod(value, base)
        out.append(chr(ord(first) + rest))
    return "".join(reversed(out)) + at + host


@functools.lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if the value isn't valid for its kind."""
    if kind == "email":
        return _new_email(value, key)
    if kind == "date":
        return _new_date(value, key)
    if kind == "address":
        return _new_address(value, key)
    if kind == "phone":
        code = re.sub(r"\D", "", value)[:3] if value.startswith("+") else ""
        short = _SHORT_CODES.match("".join(str(int(d)) for d in code))
        return _new_digits(value, key, len(short[0]) if short else len(code))
    return _new_digits(value, key, valid=identity_valid if kind == "identity" else luhn_valid)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """One row per input row: ``doc_id``, ``text`` with pseudonyms, and ``found``, an array of
    ``(kind, start, end)`` in code points of the input's text.  A NULL text stays NULL."""
    kinds = list(PATTERNS)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def replace(text: str) -> tuple[str, list[dict]]:
        found, parts, done = [], [], 0
        for match in _ANY.finditer(text):
            kind = next(k for k in kinds if match[k] is not None)
            new = pseudonym(kind, match[0], key)
            if new is not None:
                found.append({"kind": kind, "start": match.start(), "end": match.end()})
                parts += [text[done : match.start()], new]
                done = match.end()
        return "".join([*parts, text[done:]]), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                done = [replace(t) if t and _HINT.search(t) else (t, []) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([t for t, _ in done], pa.string()), pa.array([f for _, f in done], spans)],
                    ["doc_id", "text", "found"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, text string, found array<struct<kind: string, start: long, end: long>>"
    )
