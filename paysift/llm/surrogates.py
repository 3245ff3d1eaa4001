"""Surrogates for personal data: keyed stand-ins of the same kind and format.

Mail addresses, phone numbers, payment cards, social security numbers, IBANs, IPv4 and IPv6
addresses and names after a title or with a common given name are found, and in the
same document these names by themselves too. The same entity always gets the same surrogate, and different
entities get different ones; only the ending of a given name follows the gender that
the titles in its document tell. Numbers are enciphered within
their own range, so that no two can meet. Names and mail addresses are spelt in
syllables from a keyed hash; before any text is rewritten, all different ones are
checked against each other, and the words are made longer until none is shared.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import stored

#: Titles that stand before a name, by the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Mlle", "Sra", "Srta", "Señora", "Г-жа", "Госпожа"],
    "m": ["Mr", "Herr", "Herrn", "Monsieur", "Sr", "Señor", "Г-н", "Господин"],
    "": ["Dr", "Prof", "Mx"],
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
#: Common given names that are no words or places, by gender. A surname after one makes it a person's name without a title.
GIVEN_NAMES = {
    "f": ["Alice", "Amelia", "Anna", "Anne", "Barbara", "Camille", "Carmen", "Catherine", "Claudia", "Elena", "Elizabeth", "Emily",
          "Emma", "Hannah", "Helen", "Ingrid", "Isabel", "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Katharina", "Laura",
          "Linda", "Lucia", "Margaret", "Maria", "Marie", "Martina", "Mary", "Monika", "Nancy", "Nicole", "Olivia", "Patricia",
          "Petra", "Sabine", "Sandra", "Sarah", "Sofia", "Sophie", "Susan", "Teresa", "Ursula", "Анна", "Елена", "Мария", "Ольга"],
    "m": ["Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Benjamin", "Carlos", "Christopher", "Daniel", "David", "Edward",
          "Felix", "Fernando", "Friedrich", "George", "Hans", "Heinrich", "Henry", "Jacques", "James", "Javier", "Jean", "John",
          "Joseph", "Juan", "Jürgen", "Klaus", "Luis", "Matthew", "Michael", "Miguel", "Nicolas", "Oliver", "Pablo", "Paul", "Peter",
          "Philippe", "Pierre", "Richard", "Robert", "Stefan", "Stephen", "Thomas", "William", "Wolfgang", "Иван", "Михаил", "Сергей"],
}
GENDER |= {name: gender for gender, names in GIVEN_NAMES.items() for name in names}
#: Letters of surrogate words, and the endings of given names by gender.
LETTERS = {"latin": ("bdfgklmnprstvz", "aeiou", {"f": "a", "m": "n", "": "i"}),
           "cyrillic": ("бвгдзклмнпрстф", "аеиоу", {"f": "а", "m": "н", "": "и"})}
#: Enough that hundreds of thousands of names rarely meet, so that words stay the same when others join them.
SYLLABLES = 6
#: Networks with a use of their own. An address in one gets another in the same.
NETWORKS = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "127.0.0.0/8", "169.254.0.0/16", "100.64.0.0/10")]

_UPPER = "[A-ZÀ-ÖØ-ÞЀ-Я]"
_CAPITAL = rf"{_UPPER}[^\W\d_]*(?:[-'’](?![sS]\b)[^\W\d_]+)*"
ENTITY = re.compile(
    r"(?P<email>[A-Za-z0-9_%+'-]+(?:\.[A-Za-z0-9_%+'-]+)*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\w)"
    r"|(?<![\w:.])(?P<ipv6>(?:[0-9A-Fa-f]{1,4}:){1,7}(?::?[0-9A-Fa-f]{1,4}){1,7})(?![\w:])"
    r"|(?<![\w.+-])(?P<card>\d{13,19}|\d{4}(?P<gap>[\x20-])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[\x20-]\d{6}[\x20-]\d{5})(?![\w-])"
    r"|(?<![\w.-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<!\w)(?P<phone>\+1[\x20.-]?(?:\(\d{3}\)|\d{3})[\x20.-]?\d{3}[\x20.-]?\d{4}|\+\d{1,3}[\x20.-]?(?:\(\d{1,4}\)|\d{1,4})(?:[\x20.-]?\d{2,4}){2,4}"
    r"|\(\d{3}\)\x20?\d{3}[\x20.-]\d{4}|\d{3}[\x20.-]\d{3}[\x20.-]\d{4})(?![\w-])"
    rf"|(?={_UPPER})(?<!\w)(?P<title>{'|'.join(sorted((t for own in TITLES.values() for t in own), key=len, reverse=True))})\.?\x20"
    rf"(?P<name>{_CAPITAL}(?:\x20{_CAPITAL}){{0,2}})"
    rf"|(?={_UPPER})(?<!\w)(?P<person>(?P<given>{'|'.join(n for own in GIVEN_NAMES.values() for n in own)})(?:\x20{_CAPITAL}){{1,2}})")
_DIGITS = re.compile(r"\d\W{0,2}\d\W{0,2}\d")
_BEFORE_NAME = re.compile(rf"(?={_UPPER})(?<!\w)(?:{'|'.join(GENDER)})\.?\x20")

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` on a payment card."""
    doubled = (int(d) * 2 if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _network_kind(address: ipaddress.IPv4Address) -> tuple[bool, ...]:
    return address.is_global, address.is_reserved, address.is_multicast, any(address in n for n in NETWORKS)


def _cased_like(word: str, old: str) -> str:
    """``word`` in capitals or with a capital, as ``old`` is."""
    return word.upper() if len(old) > 1 and old.isupper() else word.capitalize() if old[:1].isupper() else word


def _with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


class Entity(NamedTuple):
    """Personal data at ``start`` to ``end`` of a text; ``parts`` are the kinds and values that words are spelt for."""

    kind: str
    start: int
    end: int
    text: str
    parts: list[tuple[str, str]]


class Surrogates:
    """Stand-ins under one key; ``syllables`` is the length of the words it spells."""

    def __init__(self, key: str, syllables: int = SYLLABLES):
        self.key, self.syllables = hashlib.sha256(key.encode()).digest(), syllables

    def number(self, *about: object) -> int:
        """A keyed hash of the arguments."""
        text = "\0".join(map(str, about)).encode("utf-8", "surrogatepass")
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=16).digest(), "big")

    def shuffle(self, value: int, size: int, kind: str) -> int:
        """A keyed one-to-one map of 0 .. size * size - 1 onto itself, by Feistel rounds."""
        left, right = divmod(value, size)
        for turn in range(8):
            left, right = right, (left + self.number(kind, turn, right)) % size
        return left * size + right

    def digits(self, digits: str, kind: str, fits: Callable[[str], bool] = lambda digits: True) -> str:
        """As many other digits, one to one among those that fit."""
        half, size = -(-len(digits) // 2), len(digits)
        value = int(digits)
        while True:
            value = self.shuffle(value, 10 ** half, kind + str(size))
            if value < 10 ** size and fits(found := f"{value:0{size}}"):
                return found

    def word(self, kind: str, value: str) -> str:
        """A pronounceable word in the script of ``value``."""
        script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
        consonants, vowels, endings = LETTERS[script]
        code, letters = self.number(kind[:5], value), []
        for _ in range(self.syllables):
            code, c = divmod(code, len(consonants))
            code, v = divmod(code, len(vowels))
            letters.append(consonants[c] + vowels[v])
        return "".join(letters) + (endings[kind[5:]] if kind.startswith("given") else "")

    def mail_address(self, text: str, mailbox: str, domain: str) -> str:
        """An address with words, numbers, marks and capitals in the places of those in ``text``.

        The first word is ``mailbox``, which no other address has; where there is none, it goes in front.
        """
        local, host = text.split("@")
        parts, first = [], True
        for part in re.findall(r"[A-Za-z]+|\d+|[^A-Za-z\d]+", local):
            if part.isdigit():
                part = self.digits(part, "mail" + text.lower())
            elif part.isalpha():
                word = mailbox if first else self.word("mailword", part.lower())[:max(2, len(part) // 2 * 2)]
                part, first = _cased_like(word, part), False
            parts.append(part)
        return f"{mailbox if first else ''}{''.join(parts)}@{_cased_like(domain + '.example', host) if host.isupper() else domain + '.example'}"

    def replace(self, entity: Entity) -> str:
        """The surrogate for an entity."""
        kind, text = entity.kind, entity.text
        if kind in ("email", "name"):
            words = [self.word(*part) for part in entity.parts]
            if kind == "email":
                return self.mail_address(text, *words)
            return " ".join(_cased_like(w, old) for w, old in zip(words, text.split(" ")))
        digits = re.sub(r"\D", "", text)
        if kind == "ip":
            new = old = ipaddress.ip_address(text)
            for network in NETWORKS:
                if old in network:
                    begin, bits = int(network.network_address), 32 - network.prefixlen
                    return str(ipaddress.ip_address(begin + self.shuffle(int(old) - begin, 1 << bits // 2, str(network))))
            while True:
                new = ipaddress.ip_address(self.shuffle(int(new), 1 << 16, kind))
                if _network_kind(new) == _network_kind(old):
                    return str(new)
        if kind == "ipv6":  # the first 16 bits tell what an address is for
            top, rest = divmod(int(ipaddress.ip_address(text)), 1 << 112)
            new = str(ipaddress.IPv6Address((top << 112) + self.shuffle(rest, 1 << 56, kind)))
            return new.upper() if text.isupper() else new
        if kind == "card":
            new = digits[0] + self.digits(digits[1:-1], kind)
            return _with_digits(text, new + luhn_digit(new))
        if kind == "iban":
            new = _with_digits(text[4:], self.digits(re.sub(r"\D", "", text[4:]), kind))
            whole = "".join(str(int(c, 36)) for c in (new + text[:2] + "00").replace(" ", ""))
            return f"{text[:2]}{98 - int(whole) % 97:02}{new}"
        local = digits[-10:]
        new = self.digits(local, kind, lambda found: (found[0] in "01") == (local[0] in "01"))
        return _with_digits(text, digits[:-10] + new)


def is_entity(kind: str, text: str) -> bool:
    """Whether check digits and ranges hold."""
    if kind == "card":
        digits = re.sub(r"\D", "", text)
        return luhn_digit(digits[:-1]) == digits[-1]
    if kind == "ipv6":
        try:
            return int(ipaddress.IPv6Address(text)) > 1
        except ValueError:
            return False
    return kind != "ip" or all(int(part) < 256 and str(int(part)) == part for part in text.split("."))


def name_parts(titled: Iterable[tuple[str, str]]) -> dict[str, list[tuple[str, str]]]:
    """What the names of one document, and the single words of them, are spelt from.

    ``titled`` has each title and the lower-case name after it. All titles of a full name
    tell one gender; if they tell none, those before the bare surname do, if they agree.
    """
    told = defaultdict(list)
    for title, name in titled:
        told[name] += filter(None, [GENDER[title]])
    parts, surnames, given_names = {}, {}, {}
    for name in told:
        *given, last = name.split(" ")
        if given:
            bare = set(told.get(last, ()))
            gender = told[name][0] if told[name] else bare.pop() if len(bare) == 1 else ""
            parts[name] = [("given" + gender, word) for word in given] + [("surname", last)]
            surnames[last] = parts[name][-1:]
            for part in parts[name][:-1]:
                given_names.setdefault(part[1], [part])
    bare_names = {name: [("surname", name)] for name in told if " " not in name}
    return bare_names | given_names | surnames | parts


def _untitled(names: Iterable[str]) -> tuple[re.Pattern, list[str]]:
    """Finds capitalised names, also before the s of a plural or genitive, and lists them in the order of its groups.

    Longer names go first. Initials alone do not count.
    """
    known = sorted((name for name in names if len(name) > 1), key=len, reverse=True)
    written = "|".join(f"({re.escape(name)})" + (r"(?=s?(?!\w))" if len(name) > 3 else r"(?!\w)") for name in known)
    return re.compile(rf"(?<!\w)(?={_UPPER})(?i:{written or '(?!)'})"), known


def find_entities(text: str | None) -> list[Entity]:
    """All entities of a text, in order."""
    if not text or not ("@" in text or _DIGITS.search(text) or _BEFORE_NAME.search(text)):
        return []
    found, titled = [], []
    for m in ENTITY.finditer(text):
        kind = "name" if m["name"] else "person" if m["person"] else m.lastgroup
        if kind == "person":
            found.append(Entity("name", *m.span(kind), m[kind], []))
            titled.append((m["given"], m[kind].lower()))
        elif is_entity(kind, m[kind]):
            parts = [("mailbox", m[kind].lower()), ("domain", m[kind].lower().split("@")[1])] if kind == "email" else []
            found.append(Entity(kind, *m.span(kind), m[kind], parts))
            if kind == "name":
                titled.append((m["title"], m[kind].lower()))
    if not titled:
        return found
    parts = name_parts(titled)
    (untitled, known), entities, end = _untitled(parts), [], 0
    for entity in [*found, None]:
        entities += [Entity("name", *m.span(), m[0], parts[known[m.lastindex - 1]])
                     for m in untitled.finditer(text, end, entity.start if entity else len(text))]
        if entity:
            entities.append(entity._replace(parts=parts[entity.text.lower()]) if entity.kind == "name" else entity)
            end = entity.end
    return entities


def _shared_words(parts: DataFrame, surrogates: Surrogates) -> bool:
    """Whether two values get one word, or a value gets a word that is itself one."""

    def run(batches):
        for batch in batches:
            kinds, values = (batch.column(k).to_pylist() for k in (0, 1))
            words = [surrogates.word(k, v) for k, v in zip(kinds, values)]
            yield pa.RecordBatch.from_arrays([pa.array(kinds * 2), pa.array(values * 2), pa.array(words + values)],
                                             ["kind", "value", "word"])

    words = parts.mapInArrow(run, "kind string, value string, word string")
    return not words.groupBy("kind", "word").agg(F.count("*").alias("n")).filter("n > 1").isEmpty()


def distinct_surrogates(docs: DataFrame, key: str) -> Surrogates:
    """Surrogates under ``key`` that keep all names and mail addresses of ``docs`` apart."""

    def run(batches):
        for batch in batches:
            parts = {part for text in batch.column(0) for entity in find_entities(text.as_py()) for part in entity.parts}
            kinds, values = zip(*parts) if parts else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                             ["kind", "value"])

    parts = stored(docs.select("text").mapInArrow(run, "kind string, value string").distinct(), "entity-words")
    surrogates = Surrogates(key)
    while _shared_words(parts, surrogates):
        surrogates = Surrogates(key, surrogates.syllables + 1)
    return surrogates


def replace_personal_data(docs: DataFrame, key: str, spans: str | None = None) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced by its surrogate; all columns stay.

    Only who knows ``key`` can link surrogates to entities again. ``spans`` names a column
    to add, with the kind and the original character offsets of each entity. Texts without
    entities, null and empty ones stay as they are. Repeated rows are treated alike.
    """
    surrogates = distinct_surrogates(docs, key)
    table = docs.withColumn(spans, F.expr(f"CAST(array() AS {SPANS})")) if spans else docs
    text_at, spans_at = table.columns.index("text"), table.columns.index(spans) if spans else None

    def run(batches):
        for batch in batches:
            texts, found = [], []
            for text in batch.column(text_at):
                text, end, new, places = text.as_py(), 0, [], []
                for entity in find_entities(text):
                    new += [text[end:entity.start], surrogates.replace(entity)]
                    end = entity.end
                    places.append({"kind": entity.kind, "start": entity.start, "end": end})
                texts.append("".join([*new, text[end:]]) if new else text)
                found.append(places)
            columns = list(batch.columns)
            columns[text_at] = pa.array(texts, pa.string())
            if spans:
                columns[spans_at] = pa.array(found, _SPANS)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return table.mapInArrow(run, table.schema)
