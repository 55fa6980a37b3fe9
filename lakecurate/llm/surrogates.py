"""Personal data replaced by keyed surrogates of the same type and format.

Each kind of entity writes its values as numbers below some bound, one bound per
format, and a keyed ring of those numbers gives each its successor as surrogate.  So one
value always gets one surrogate, in every document (coreference), and two values
never share one (distinctness), without any table of values.  The collision
check walks on along the ring while a surrogate breaks a rule of its kind; it
never comes back to the original before all others.  Letters stay letters of their script and case, vowels
stay vowels, and a name keeps its last letter, which marks gender in many
languages.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.storage import free_name, text_or_empty

ROUNDS = 6


def _shuffled(value: int, bound: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. ``bound`` - 1, or its inverse: a Feistel network over an even number of bits, walked back into range."""
    half = max(1, ((bound - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = (value & mask, value >> half) if back else (value >> half, value & mask)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            told = f"{tweak}|{bound}|{step}|{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(told, key=key, digest_size=half // 8 + 1).digest(), "little")
            left, right = right, left ^ (mixed & mask)
        value = right << half | left if back else left << half | right
        if value < bound:
            return value


def successors(value: int, bound: int, key: bytes, tweak: str) -> Iterator[int]:
    """The other numbers below ``bound`` in a keyed order, from the one after ``value`` on.

    All numbers lie on one ring, so taking the first successor that passes some
    test maps the numbers that pass it one to one, and none to itself.
    """
    place = _shuffled(value, bound, key, tweak)
    for ahead in range(1, bound):
        yield _shuffled((place + ahead) % bound, bound, key, tweak, back=True)


# Letters that replace each other: vowels and consonants of a script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
CLASSES = {letter: letters for letters in (*LETTERS, "0123456789") for letter in letters}
# Signs that replace each other where a value has nothing else.
SIGNS_ALONE = "!#$%&*+-./:<=>?@^_|~"
BLOCK = 48  # characters that change together


@lru_cache(maxsize=None)
def class_of(character: str) -> str:
    """The characters that may stand for ``character``; empty if it stays.

    Letters and digits outside the lists above share a class with those of their
    kind near them in Unicode, so they keep their script.
    """
    if character in CLASSES:
        return CLASSES[character]
    kind, start = unicodedata.category(character), ord(character) & ~127
    if kind not in ("Lu", "Ll", "Lt", "Lo", "Nd"):
        return ""
    near = [chr(code) for code in range(start, start + 128)]
    plain = lambda c: len(c.upper()) == 1 and (kind != "Ll" or c.upper().lower() == c)
    found = "".join(c for c in near if unicodedata.category(c) == kind and c not in CLASSES and plain(c))
    return found if character in found and len(found) > 1 else ""


def same_format(value: str, key: bytes, kind: str, fixed: Callable[[int], bool], valid: Callable[[str], bool]) -> str:
    """A surrogate of ``value`` with each character in its class; places that are ``fixed`` keep theirs.

    A long value changes block by block, each in a way that depends on all before it.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    classes = [class_of(c) for c in lower]
    places = [i for i, letters in enumerate(classes) if letters and not fixed(i)] or [i for i, letters in enumerate(classes) if letters]
    if not places:
        classes = [SIGNS_ALONE if c in SIGNS_ALONE else "" for c in lower]
        places = [i for i, letters in enumerate(classes) if letters]
    if not places:  # nothing of a kind that could change
        return hashlib.blake2b(value.encode(), key=key, digest_size=16).hexdigest()
    moving = set(places)
    shape = "".join(f"{len(classes[i])}{classes[i][0]}" if i in moving else c for i, c in enumerate(lower))
    tweak = hashlib.blake2b(f"{kind}|{shape}".encode()).hexdigest()
    made = list(lower)
    for at in range(0, len(places), BLOCK):
        block = places[at : at + BLOCK]
        bound, number = 1, 0
        for i in block:
            number = number * len(classes[i]) + classes[i].index(lower[i])
            bound *= len(classes[i])
        for rest in successors(number, bound, key, tweak):
            for i in reversed(block):
                rest, letter = divmod(rest, len(classes[i]))
                made[i] = classes[i][letter]
            if valid("".join(made) if len(places) <= BLOCK else ""):
                break
        tweak = hashlib.blake2b(f"{tweak}|{''.join(lower[i] for i in block)}".encode()).hexdigest()
    return "".join(n.upper() if v != w else n for n, v, w in zip(made, value, lower))


def checksum_holds(number: str) -> bool:
    """Whether the digits of a card number pass the Luhn check."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def _address(value: str, key: bytes) -> str:
    """Another IPv4 address whose four numbers have as many digits as before."""
    ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
    parts = value.split(".")
    bound, number = 1, 0
    for part in parts:
        low, size = ranges[len(part)]
        number, bound = number * size + int(part) - low, bound * size
    number = next(successors(number, bound, key, "address|" + ".".join(str(len(p)) for p in parts)))
    made = []
    for part in reversed(parts):
        low, size = ranges[len(part)]
        number, at = divmod(number, size)
        made.append(str(at + low))
    return ".".join(reversed(made))


def _card(value: str, key: bytes) -> str:
    """Keeps the first digit (the card's network) and whether the check digit is right."""
    right = checksum_holds(value)
    return same_format(value, key, "card", lambda i: i == 0, lambda new: checksum_holds(new) == right)


def _email(value: str, key: bytes) -> str:
    """Name and domain change apart, so addresses of one domain still share one; its ending stays."""
    name, _, domain = value.rpartition("@")
    ending = domain.rindex(".")
    return (
        same_format(name, key, "mailbox|" + domain.lower(), lambda i: False, lambda new: True)
        + "@"
        + same_format(domain, key, "domain", lambda i: i >= ending, lambda new: True)
    )


def _phone(value: str, key: bytes) -> str:
    """Keeps the country code."""
    country = re.match(r"\+\d{1,3}(?=\D)|", value).end()
    return same_format(value, key, "phone", lambda i: i < country, lambda new: True)


def _secret(value: str, key: bytes) -> str:
    return same_format(value, key, "secret", lambda i: False, lambda new: True)


def _access_key(value: str, key: bytes) -> str:
    return same_format(value, key, "access key", lambda i: i < 4, lambda new: True)


def _name(value: str, key: bytes) -> str:
    """Each part of a name on its own, so that 'Mrs Ana Silva' and 'Mrs Silva' stay one person."""
    return re.sub(r"\w+", lambda part: same_format(part[0], key, "name", lambda i: i == len(part[0]) - 1, lambda new: True), value)


def _tax_number(value: str, key: bytes) -> str:
    return same_format(value, key, "personal number", lambda i: False, lambda new: True)


def _account(value: str, key: bytes) -> str:
    """Keeps the country of an IBAN."""
    return same_format(value, key, "account", lambda i: i < 2, lambda new: True)


OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Not before a number of its own, which a phone number in front of it must leave whole.
APART = rf"(?!{OCTET}(?:\.{OCTET}){{3}}|[3-6]\d{{3}}[ -]?\d{{4}}[ -]?\d{{4}}|\d{{3}}-\d\d-\d{{4}}|\d{{3}}[.-]\d{{3}}[.-]\d{{2,4}})"
# Kind -> (pattern, surrogate).  The group named like the kind is replaced; earlier kinds win.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str]]] = {
    "email": (r"(?<![\w.+-])(?P<email>[\w.+-]++(?<=\w)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})", _email),
    "secret": (
        r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b\s*[=:]\s*[\"']?)(?P<secret>[^\s\"',;]{6,})",
        _secret,
    ),
    "access_key": (r"\b(?P<access_key>(?:AKIA|ASIA)[A-Z0-9]{16})\b", _access_key),
    "account": (r"\b(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b", _account),
    "address": (rf"(?<![\d.])(?P<address>{OCTET}(?:\.{OCTET}){{3}})(?!\.?\d)", _address),
    "card": (r"(?<!\d)(?P<card>[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4})(?!\d)", _card),
    "phone": (rf"(?P<phone>\+(?=(?:[ .()-]{{0,3}}\d){{7}})\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d(?:(?:[.-]| {APART})?\d){{3,13}}(?<=\d\d)(?!\d)|" r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{2,4}\) ?\d{3,5}[ .-]\d{4}|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4})(?!\d)", _phone),
    "tax_number": (r"(?<![\d-])(?P<tax_number>\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2})(?![\d-])", _tax_number),
    "name": (
        r"\b(?:Mrs?|Ms|Miss|Dr|Sr|Sra|Herr|Frau|Mme|Monsieur|Madame|Señora?|Господин|Госпожа)\b\.? (?P<name>[^\W\d_a-zà-ÿа-яα-ω]\w+(?: [^\W\d_a-zà-ÿа-яα-ω]\w+)?)",
        _name,
    ),
}
# What every kind but names needs somewhere in the text, and what names need.
SIGNS = re.compile(r"@|\d{3}|\d\.\d|\+\d|[A-Z]{2}\d\d|(?i:password|passwd|pwd|secret|token|key)|AKIA|ASIA|(?:Mr|Mrs|Ms|Miss|Dr|Sra?|Herr|Frau|Mme|Monsieur|Madame|Señora?|Господин|Госпожа)\.? ")


@lru_cache(maxsize=1)
def _patterns() -> re.Pattern:
    return re.compile("|".join(pattern for pattern, _ in KINDS.values()))


CAPITALISED = re.compile(r"\b[^\W\d_a-zà-ÿа-яα-ω]\w+")


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in ``text``, in order.

    Where a name is told by its form of address, its parts also count wherever
    else they stand as capitalised words.
    """
    found = [(match.lastgroup, *match.span(match.lastgroup)) for match in _patterns().finditer(text)]
    parts = {part.lower() for kind, start, end in found if kind == "name" for part in re.findall(r"\w+", text[start:end])}
    if parts:
        gaps = zip([0, *(end for _, _, end in found)], [*(start for _, start, _ in found), len(text)])
        words = [match for start, end in gaps for match in CAPITALISED.finditer(text, start, end)]
        found += [("name", *match.span()) for match in words if match[0].lower() in parts]
    return sorted(found, key=lambda entity: entity[1])


@lru_cache(maxsize=100_000)
def _remembered(kind: str, value: str, key: bytes) -> str:
    return KINDS[kind][1](value, key)


def surrogate(kind: str, value: str, key: bytes) -> str:
    return _remembered(kind, value, key) if len(value) < 100 else KINDS[kind][1](value, key)


def replaced(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with surrogates, and (kind, start, length) of each in the new text."""
    if not SIGNS.search(text):
        return text, []
    made, found, at, moved = [], [], 0, 0
    for kind, start, end in entities(text):
        new = surrogate(kind, text[start:end], key)
        made += [text[at:start], new]
        found.append((kind, start + moved, len(new)))
        moved += len(new) - (end - start)
        at = end
    return "".join([*made, text[at:]]), found


def with_surrogates(documents: DataFrame, key: str, spans: str | None = "entities") -> DataFrame:
    """``documents`` with ``text`` rewritten and a column ``spans`` of the surrogates' (kind, start, length) added.

    Emails, phone and card numbers, IPv4 addresses, bank accounts, personal
    numbers, credentials and names are replaced; a name is known by a form of
    address before it, and then replaced in the whole text.  The same ``key``
    gives the same surrogates in every run; keep it secret, as it also undoes
    them.  A null text stays null and has no entities.  Texts and values of any
    length are read whole, in time that grows with their length.  Repeated rows get
    equal texts, an empty table gives none, and other columns pass through unread: if
    one is named like ``spans``, the new one gets underscores behind its name.
    """
    secret = hashlib.sha256(key.encode()).digest()
    entity = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    @F.arrow_udf("struct<text: string, entities: array<struct<kind: string, start: int, length: int>>>")
    def rewrite(texts: pa.Array) -> pa.Array:
        rows = [replaced(text, secret) for text in texts.to_pylist()]
        found = [[{"kind": k, "start": s, "length": n} for k, s, n in entities] for _, entities in rows]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in rows], pa.string()), pa.array(found, entity)], ["text", "entities"])

    done = free_name("done", documents.columns)
    changed = documents.withColumn(done, rewrite(text_or_empty())).withColumn("text", F.when(F.col("text").isNotNull(), F.col(f"{done}.text")))
    if spans is not None:
        changed = changed.withColumn(free_name(spans, documents.columns), F.col(f"{done}.entities"))
    return changed.drop(done)
