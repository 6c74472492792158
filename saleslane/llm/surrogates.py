"""Replacement of personal data by invented data of the same kind.

Emails, phone numbers, card and social security numbers, bank accounts, IP
addresses, secrets and names after a title are found in the whole text; so are
all other mentions of such a name in the same text.  Each
distinct entity gets one surrogate, drawn from a keyed hash, that keeps its
format, script and letter case; names keep their gender and card numbers their
check digit.  One entity has the same surrogate in all documents, whichever
way it is written.  Surrogates that two entities share, or that equal a real
entity of the corpus, are drawn again until none is left.

Only documents that can hold an entity are shuffled.  Null and empty texts,
and texts without entities, stay as they are; repeated rows get equal texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.llm.staging import staged

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr")
TITLES = "|".join((*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"))

ENTITIES = re.compile(
    r"(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w))"
    r"|(?P<card>(?<!\w)\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
)
EMAIL = re.compile(r"(?P<email>(?<![\w.+-])[\w.+-]+@[^\W_][\w-]*(?:\.[^\W_][\w-]*)+)")
SECRET = re.compile(
    r"(?i:token|secret|api[_-]?key|access[_-]?key)"
    r"(?:\W{1,6}(?P<secret>(?=[A-Za-z+/_-]*\d)[\w+/-]{16,})|[\"']?\s?[:=]\s?[\"']?(?P<short>(?=[\w+/-]*[A-Za-z])(?=[A-Za-z+/_-]*\d)[\w+/-]{8,}))"
)
# After a colon or an equals sign a password may be a plain word if it is quoted or ends the line; elsewhere it has a digit.
PASSWORDS = "password|passwd|passphrase|passcode|pwd"
PASSWORD = re.compile(
    rf"(?i:{PASSWORDS})(?:"
    r"[\"']?\s?(?:=>|[:=])\s?(?:[\"'](?P<quoted>(?=[^\"'\n]*[^\W_])[^\"'\n]{3,})[\"']|(?P<last>(?=\S*[^\W_])[^\s\"'<>,;&]{3,}[^\s\"'<>,;&.!?)\]}])(?=[.!?)\]}]*\s*(?:$|[\n,;&<])))"
    r"|(?:\W{1,6}|\s(?:is|was)\W{1,3})(?P<word>(?=[^\s\d]*\d)[^\s\"'<>,;&]{3,}[^\s\"'<>,;&.!?)\]}]))"
)
TITLE = re.compile(rf"\b(?P<title>{TITLES})\b\.?")
NAME = r"[^\W\d_](?:\w|['’-](?!s\b)(?=\w))+"
NAME_PART = re.compile(rf"(?: |(?<=\.)-?)(?:(?P<name>{NAME})|(?P<initial>[^\W\d_])(?:\.|(?= \w)))")
# Initials count from their first letter on, so a long run of them is read once.
MENTION = re.compile(rf"(?<!\w)(?<!\b[^\W\d_]\.)(?<!\b[^\W\d_]\.[ -])(?P<initials>(?:[^\W\d_]\.[ -]?)*)(?P<name>{NAME})")
PARTICLES = frozenset("al bin da de del della den der di dos du el la le ten ter van von zu".split())

# Names that are also words a sentence may begin with: on their own, away from a title, they are taken for the word.
ORDINARY_WORDS = frozenset("art best bill can close early faith grace grant hope joy just long mark may miles will young".split())

# Every entity has a digit, an @, a title or a word for passwords: other texts need no search.
MAY_HOLD_ENTITY = rf"[0-9@]|\b({TITLES})\b|(?i:{PASSWORDS})"

LATIN = "abcdefghijklmnopqrstuvwxyz"
# Letters to draw from, by script: Latin with marks, Greek, Cyrillic, Hebrew, Arabic, Devanagari, kana, Han, Hangul.
ALPHABETS = ["àáâäçèéêëíîïñóôöùúûü"] + [
    "".join(map(chr, range(first, last)))
    for first, last in (
        (0x3B1, 0x3CA), (0x430, 0x450), (0x5D0, 0x5EB), (0x627, 0x64B), (0x905, 0x93A),
        (0x3041, 0x3097), (0x30A1, 0x30FB), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4),
    )
]

SYLLABLES = "ba be bo da de do fa fe ga go ha ka ke la le lo ma me mi mo na ne no pa ra re ri ro sa se ta te to va vi".split()
ENDINGS = {"female": ("na", "lia", "ra"), "male": ("n", "rd", "ko"), "given": ("l", "s"), "surname": ("man", "ler", "sen", "ton")}


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity, in order and without overlaps."""
    found = []
    if "@" in text:
        found += [(*m.span("email"), "email") for m in EMAIL.finditer(text)]
    if re.search(r"\d", text):
        found += [(*m.span(m.lastgroup), "secret") for m in SECRET.finditer(text)]
        found += [(*m.span(), m.lastgroup) for m in ENTITIES.finditer(text) if m.lastgroup != "ip" or _is_address(m[0])]
    found += [(*m.span(m.lastgroup), "secret") for m in PASSWORD.finditer(text)]
    found += _names(text)
    kept: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda e: (e[0], -e[1])):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end, kind))
    return kept


def _names(text: str) -> list[tuple[int, int, str]]:
    """Names after a title, and every other mention of them; initials are spans of their own."""
    found, kinds = [], {}
    for m in TITLE.finditer(text):
        gender = "female" if m["title"] in FEMALE_TITLES else "male" if m["title"] in MALE_TITLES else "given"
        parts, at = [], m.end()
        while part := NAME_PART.match(text, at):
            word = part[part.lastgroup]
            follows = part["initial"] and part[0][-1] != "." and not text[part.end() + 1].isupper()
            has_case = word[0].upper() != word[0].lower()
            if word not in PARTICLES and ((has_case and not word[0].isupper()) or follows or TITLE.fullmatch(word)):
                break
            if not has_case and parts:
                break
            if word not in PARTICLES:
                parts.append((*part.span(part.lastgroup), part.lastgroup))
            at = part.end()
            if not has_case:  # Nothing tells where such a name ends: take one word.
                break
        for i, (start, end, group) in enumerate(parts):
            kind = "initial" if group == "initial" else "surname" if i == len(parts) - 1 else gender
            found.append((start, end, kind))
            if kind != "initial":
                name = text[start:end]
                for form in (name, name.upper(), name.capitalize()):
                    if kinds.get(form, "given") == "given":  # "Dr. Ann Lee" is a woman if "Mrs. Ann Lee" is.
                        kinds[form] = kind
    found = [(start, end, kinds.get(text[start:end], kind) if kind != "initial" else kind) for start, end, kind in found]
    if kinds:
        taken = {start for start, _, _ in found}
        for m in MENTION.finditer(text):
            words = [m.span("name")] if m["name"] in kinds else [(m.start("name") + w.start(), m.start("name") + w.end()) for w in re.finditer(r"\w+", m["name"])]
            mentions = [(start, end, kinds[text[start:end]]) for start, end in words if text[start:end] in kinds]
            if mentions:
                mentions += [(i, i + 1, "initial") for i in range(*m.span("initials")) if text[i].isupper()]
            found += [mention for mention in mentions if mention[0] not in taken]
        starts, ends = {start for start, _, _ in found}, {end for _, end, _ in found}
        alone = lambda start, end: start not in taken and start - 1 not in ends and end + 1 not in starts
        found = [e for e in found if text[e[0] : e[1]].lower() not in ORDINARY_WORDS or not alone(*e[:2])]
    return found


def _is_address(text: str) -> bool:
    return all(int(part) <= 255 for part in text.split("."))


def _lower(char: str) -> str:
    return char.lower() if len(char.lower()) == 1 else char


def plain_form(kind: str, entity: str) -> str:
    """One spelling for all ways to write an entity: digits alone for numbers, lower case for the rest."""
    if kind in ("phone", "card", "ssn"):
        return "".join(c for c in entity if c.isdigit())
    return "".join(map(_lower, entity.replace(" ", "") if kind == "iban" else entity))


def draw_surrogate(key: str, kind: str, entity: str, attempt: int) -> str:
    """Surrogate of an entity in its plain form; another one for every attempt.

    The first attempts keep the length.  Later ones add characters, so that
    short entities never run out of surrogates.
    """
    extra = 2 * max(0, attempt - 2)
    secret = hashlib.sha256(key.encode()).digest()
    if kind == "initial":  # The next letter in a secret order: no two initials become the same one.
        letters = next((a for a in (LATIN, *ALPHABETS) if entity in a), entity)
        order = sorted(letters, key=lambda c: hashlib.blake2b(c.encode(), key=secret).digest())
        return order[(order.index(entity) + 1) % len(order)]
    seed = f"{kind}\0{entity}\0{attempt}".encode()
    stream = hashlib.shake_256(hashlib.blake2b(seed, key=secret).digest())
    numbers = iter(stream.digest(4 * (len(entity) + extra + 8)))
    below = lambda n: int.from_bytes(bytes(next(numbers) for _ in range(3))) % n
    if kind in ENDINGS and not any(c in LATIN for c in entity):
        return "".join(_like(c, below) for c in entity + entity[-1] * extra)
    if kind in ENDINGS:
        return "".join(SYLLABLES[below(len(SYLLABLES))] for _ in range(2 + attempt // 4)) + ENDINGS[kind][below(len(ENDINGS[kind]))]
    if kind == "ip":
        if attempt > 8:  # The corpus holds a good part of all short addresses: take the range reserved for examples.
            return "2001:db8:" + ":".join(f"{below(1 << 16):x}" for _ in range(6))
        ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        parts = [(1, 254) if extra else ranges[len(p)] for p in entity.split(".")]
        return ".".join(str(low + below(high - low + 1)) for low, high in parts)
    if kind == "email":
        local, _, domain = entity.rpartition("@")
        reserved = re.search(r"(^|\.)example\.(com|net|org)$", domain)
        return "".join(_like(c, below) for c in local + "x" * extra) + "@" + (domain if reserved else "example.com")
    keep = {"phone": 1, "iban": 2}.get(kind, 0)  # country
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+", entity)
    drawn = entity[:keep] + "".join("0123456789abcdef"[below(16)] if hexadecimal else _like(c, below) for c in entity[keep:] + "0" * extra)
    if kind == "card" and _luhn(entity) == 0:
        drawn = next(drawn[:-1] + d for d in "0123456789" if _luhn(drawn[:-1] + d) == 0)
    return drawn


def _like(char: str, below: Callable[[int], int]) -> str:
    """A drawn character of the same class and script."""
    if char.isdigit():
        return "0123456789"[below(10)]
    if "a" <= char <= "z":
        return chr(ord("a") + below(26))
    alphabet = next((a for a in ALPHABETS if char in a), None)
    return alphabet[below(len(alphabet))] if alphabet else char


def _luhn(digits: str) -> int:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10


def dress(kind: str, entity: str, surrogate: str) -> str:
    """The surrogate written the way the entity was: same separators and letter case."""
    if kind in ENDINGS:
        return surrogate.upper() if entity.isupper() and len(entity) > 1 else surrogate.capitalize()
    if kind == "ip" or (kind == "email" and len(surrogate) != len(entity)):
        return surrogate
    skipped = (lambda c: not c.isdigit()) if kind in ("phone", "card", "ssn") else (lambda c: kind == "iban" and c == " ")
    upper = entity.isupper()
    rest = iter(surrogate)
    same_length = "".join(c if skipped(c) else (n.upper() if upper or c.isupper() else n) for c in entity for n in [None if skipped(c) else next(rest)])
    return same_length + "".join(rest)


def _entities(docs: DataFrame) -> DataFrame:
    """``text_key``, ``kind`` and plain ``entity`` for every entity of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {
                (key, kind, plain_form(kind, text[start:end]))
                for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist())
                for start, end, kind in find_entities(text)
            }
            columns = zip(*sorted(rows)) if rows else ([], [], [])
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text_key", "kind", "entity"])

    return docs.select("text_key", "text").mapInArrow(find, "text_key long, kind string, entity string").distinct()


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity`` and a ``surrogate`` that no other entity has and that is no entity of the corpus.

    Initials are too few for the latter: theirs may be another person's.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("kind", "entity", "attempt")))
            drawn = pa.array([draw_surrogate(key, *row) for row in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, drawn], [*batch.schema.names, "surrogate"])

    schema = "kind string, entity string, attempt int, surrogate string"
    known = staged(entities.select("kind", "entity").distinct(), "entities")
    drawn = staged(known.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema), "surrogates")
    while True:
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("owner"))
        real = known.where("kind != 'initial'").select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = F.coalesce("real", F.lit(False)) | (F.col("owner.entity") != F.col("entity"))
        checked = staged(checked.select("kind", "entity", "attempt", "surrogate", clash.alias("clash")), "surrogates")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "entity", "surrogate")
        again = checked.where("clash").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        drawn = staged(checked.where("not clash").drop("clash").select("kind", "entity", "attempt", "surrogate").union(again.mapInArrow(draw, schema)), "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_entities`` replaced per document (replacing a column of that name)."""
    docs = docs.drop("n_entities")
    rows = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("text_key"))
    may_hold = F.coalesce(F.col("text").rlike(MAY_HOLD_ENTITY), F.lit(False))
    found = staged(_entities(rows.where(may_hold)), "text-entities")
    table = found.join(assign_surrogates(found, key), ["kind", "entity"]).groupBy("text_key").agg(
        F.collect_list(F.struct("kind", "entity", "surrogate")).alias("surrogates")
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, known in zip(batch.column("text").to_pylist(), batch.column("surrogates").to_pylist()):
                surrogate = {(s["kind"], s["entity"]): s["surrogate"] for s in known or []}
                parts, at, spans = [], 0, find_entities(text) if known else []
                for start, end, kind in spans:
                    entity = text[start:end]
                    parts += [text[at:start], dress(kind, entity, surrogate[kind, plain_form(kind, entity)])]
                    at = end
                texts.append("".join(parts) + text[at:])
                counts.append(len(spans))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts), pa.array(counts, pa.int64())], ["row", "new_text", "n_entities"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, new_text string, n_entities long"
    changed = rows.where(may_hold).join(table, "text_key", "left").select("row", "text", "surrogates").mapInArrow(rewrite, schema)
    same = rows.where(~may_hold).select("row", F.col("text").alias("new_text"), F.lit(0).cast("long").alias("n_entities"))
    columns = [F.col("new_text").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return changed.union(same).select(*columns, "n_entities")
