"""Replacement of personal data and secrets by keyed surrogates.

Each detected entity is rewritten by a keyed permutation of all strings of its
format: digits stay digits, letters stay letters of their script and case, and
separators stay.  A permutation cannot send two entities to one surrogate, so
distinct entities stay distinct in the whole corpus without any exchange
between tasks, and the same entity has the same surrogate everywhere.  Where
only part of a format is valid, the permutation is applied again until its
value is valid, which keeps it one-to-one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from math import gcd

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Alphabets that a letter is replaced within.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äëïöü", "ñçß",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX = "0123456789abcdef"

# Given names that stand for each other, by gender.
FEMALE_NAMES = ["Anna", "Carmen", "Claire", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Marie", "Sarah", "Sophie"]
MALE_NAMES = ["Carlos", "David", "Hans", "James", "Jean", "John", "Juan", "Louis", "Michael", "Paul", "Peter", "Thomas"]

FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra"]
MALE_TITLES = ["Mr", "Monsieur", "Herr", "Señor", "Sr"]

_TITLES = "|".join(FEMALE_TITLES + MALE_TITLES)
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<access_key>(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9]))"
    r"|(?P<secret>(?:(?<=password=)|(?<=passwd=)|(?<=secret=)|(?<=api_key=)|(?<=token=)|(?<=token = \")|(?<=secret = \")"
    r"|(?<=password = \")|(?<=api_key = \"))[A-Za-z0-9_/+-]{8,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w-])(?:\d{4}([ -])\d{4}\6\d{4}\6\d{4}|\d{13,19})(?![\w]|-\d))"
    r"|(?P<phone>(?<![\w+.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))")
# Names after a title: capitalised words and initials, with particles such as "van" before them.
_UPPER = "".join(c for c in map(chr, range(0x10000)) if c.isupper() and c.isalpha())
_NOT_NAMES = "The|He|She|It|They|We|You|In|On|At|And|But|Der|Die|Das|Er|Sie|Es|Und|Le|Il|Elle|Et|El|Ella|Y"
_NAME = rf"(?:(?:van|von|der|den|de|del|della|di|da|du|la|le|zu) )*(?!(?:{_TITLES}|{_NOT_NAMES})\b)[{_UPPER}][^\W\d_]*"
PERSON = re.compile(rf"\b(?:{_TITLES})\.? (?P<names>{_NAME}(?:(?:(?<=\b[{_UPPER}])\. ?| |['’-]){_NAME})*)")
NAME_WORD = re.compile(rf"[{_UPPER}][^\W\d_]+")
CUE = re.compile(r"[\d@=]|A[KS]IA")  # every entity has or follows one of these


def permute(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed one-to-one map of number lists with values[i] in range(sizes[i])."""
    half = (len(values) + 1) // 2
    sides = [list(values[:half]), list(values[half:])]
    limits = [sizes[:half], sizes[half:]]
    for turn in range(ROUNDS):
        to, by = turn % 2, 1 - turn % 2
        seed = key + repr((turn, sizes, sides[by])).encode()
        stream = b"".join(hashlib.blake2b(seed, salt=i.to_bytes(2, "big")).digest() for i in range(len(sides[to]) // 16 + 1))
        sides[to] = [(v + int.from_bytes(stream[4 * i:4 * i + 4], "big")) % n
                     for i, (v, n) in enumerate(zip(sides[to], limits[to]))]
    return sides[0] + sides[1]


def _rewrite(text: str, alphabet_of: Callable[[int, str], str], key: bytes) -> str:
    """Permute the characters that have an alphabet; keep case and the rest."""
    lower = [str(int(c)) if c.isdecimal() else c.lower() for c in text]
    places = [(i, a) for i, c in enumerate(lower) if c in (a := alphabet_of(i, c)) and a]
    values = permute([a.index(lower[i]) for i, a in places], [len(a) for _, a in places], key)
    for (i, a), v in zip(places, values):
        lower[i] = a[v].upper() if text[i].isupper() else a[v]
    return "".join(lower)


def _letters_and_digits(_: int, c: str) -> str:
    if c.isdigit():
        return "0123456789"
    return "abcdefghijklmnopqrstuvwxyz" if c.isascii() else next((a for a in ALPHABETS if c in a), "")


def _email(text: str, key: bytes) -> str:
    top = text.rindex(".")  # the top-level domain stays
    return _rewrite(text, lambda i, c: _letters_and_digits(i, c) if i < top else "", key)


def _secret(text: str, key: bytes) -> str:
    if all(c in HEX for c in text):
        return _rewrite(text, lambda i, c: HEX, key)
    return _rewrite(text, _letters_and_digits, key)


def _access_key(text: str, key: bytes) -> str:
    return text[:4] + _rewrite(text[4:], _letters_and_digits, key)


def _ip(text: str, key: bytes) -> str:
    parts = [int(x) for x in text.split(".")]
    usable = lambda p: 1 <= p[0] <= 223 and p[0] not in (10, 127)
    inside = usable(parts)
    parts = permute(parts, [256] * 4, key)
    while usable(parts) != inside:
        parts = permute(parts, [256] * 4, key)
    return ".".join(map(str, parts))


def _check_sum(digits: list[int]) -> int:
    doubled = [d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def _card(text: str, key: bytes) -> str:
    """The issuer's digit stays, and a valid check digit stays valid."""
    digits = [int(c) for c in text if c.isdigit()]
    off = (digits[-1] - _check_sum(digits[:-1])) % 10
    body = digits[:1] + permute(digits[1:-1], [10] * (len(digits) - 2), key)
    new = iter(body + [(_check_sum(body) + off) % 10])
    return "".join(str(next(new)) if c.isdigit() else c for c in text)


def _phone(text: str, key: bytes) -> str:
    """The country code stays; so does whether an area or exchange code starts with 2-9."""
    national = [i for i, c in enumerate(text) if c.isdigit()]
    national = national[-10:] if len(national) > 10 else national[2:] if text.startswith("+") else national
    starts = {national[0], national[3]} if len(national) == 10 else set()
    digits = [(str(int(text[i])), ("23456789" if int(text[i]) > 1 else "01") if i in starts else "0123456789") for i in national]
    values = permute([a.index(c) for c, a in digits], [len(a) for _, a in digits], key)
    out = list(text)
    for i, (_, a), v in zip(national, digits, values):
        out[i] = a[v]
    return "".join(out)


def _ssn(text: str, key: bytes) -> str:
    return _rewrite(text, _letters_and_digits, key)


def _respelled(name: str, key: bytes) -> str:
    """Another spelling for each name of a shape.  The first letter moves by a
    step that the other letters decide, so it never stays what it was."""
    alphabet = lambda c: next((a for a in ALPHABETS if c.lower() in a), "")
    at = next((i for i, c in enumerate(name[:-1]) if alphabet(c)), None)
    if at is None:
        return name
    letters, others = alphabet(name[at]), name[:at] + name[at + 1:]
    steps = [s for s in range(1, len(letters)) if gcd(s, len(letters)) == 1]
    step = steps[int.from_bytes(hashlib.blake2b(others.encode(), key=key[:64]).digest()[:8], "big") % len(steps)]
    letter = letters[(letters.index(name[at].lower()) + step) % len(letters)]
    new = _rewrite(name[:-1], lambda i, c: alphabet(c) if i != at else "", key) + name[-1]
    return new[:at] + (letter.upper() if name[at].isupper() else letter) + new[at + 1:]


def person_name(name: str, key: bytes) -> str:
    """Known given names stand for each other within a gender; other names are
    respelled in their script, with the ending that often marks gender kept."""
    for names in (FEMALE_NAMES, MALE_NAMES):
        if name in names:
            order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key[:64]).digest())
            return order[(order.index(name) + 1) % len(order)]
    new = _respelled(name, key)
    while new in FEMALE_NAMES or new in MALE_NAMES:
        new = _respelled(new, key)
    return new


REWRITE = {"email": _email, "access_key": _access_key, "secret": _secret, "ip": _ip, "card": _card, "phone": _phone, "ssn": _ssn}


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and each one's (kind, begin, end) in it."""
    found: list[tuple[str, int, int, str]] = []
    if CUE.search(text):
        for m in ENTITY.finditer(text):
            kind = next(k for k in REWRITE if m[k] is not None)
            found.append((kind, m.start(), m.end(), REWRITE[kind](m[0], key + kind.encode())))
    names = {name for m in PERSON.finditer(text) for name in NAME_WORD.findall(m["names"])}
    if names:  # also where they stand without the title
        new_names = {n: person_name(n, key) for n in names}
        new_names |= {n.upper(): new.upper() for n, new in new_names.items() if n.upper() not in names}
        for m in NAME_WORD.finditer(text):
            if m[0] in new_names and not (m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] == "_")):
                found.append(("person", m.start(), m.end(), new_names[m[0]]))
    if not found:
        return text, []
    parts, spans, at, size = [], [], 0, 0
    for kind, begin, end, new in sorted(found, key=lambda x: x[1]):
        if begin < at:
            continue  # inside an entity that is already replaced
        parts += [text[at:begin], new]
        size += begin - at + len(new)
        spans.append((kind, size - len(new), size))
        at = end
    return "".join(parts) + text[at:], spans


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", spans_col: str | None = "entities") -> DataFrame:
    """Replace personal data and secrets in ``text_col``.

    Detected are e-mail addresses, phone, payment card and social security
    numbers, IP addresses, access keys, passwords and tokens that are named as
    such, and names after a title, with all further mentions of their words in
    the same text.  ``key`` (any text) decides the surrogates:
    tables treated with the same key stay joinable, and without it they cannot
    be turned back.  All columns and rows are kept; ``spans_col``, if named, is
    added with each surrogate's kind and character offsets, and replaces a
    column of that name.

    Null stays null, and a text without entities is returned unchanged.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text_in")
            texts, spans = [], []
            for text in batch.column(at):
                new, own = replace_entities(text.as_py(), secret) if text.is_valid else (None, None)
                texts.append(new)
                spans.append(own and [{"kind": k, "begin": b, "end": e} for k, b, e in own])
            columns = [c for i, c in enumerate(batch.columns) if i != at] + [pa.array(texts, pa.string()), pa.array(spans, SPANS)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    held = docs.select(*others, F.col(f"`{text_col}`").cast("string").alias("text_in"))
    names = [*held.columns[:-1], "text_out", "spans"]
    kinds = ", ".join(f"{c} {t}" for c, t in held.dtypes[:-1])
    out = held.mapInArrow(run, f"{kinds}{', ' * bool(kinds)}text_out string, spans array<struct<kind: string, begin: int, end: int>>")
    back = [F.col("text_out" if c == text_col else f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c != spans_col]
    return out.select(*back, *([F.coalesce("spans", F.array().cast(out.schema["spans"].dataType)).alias(spans_col)] if spans_col else []))
