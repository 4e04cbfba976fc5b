"""Replace personal data in texts by keyed surrogates.

Every detected value gets a stand-in of the same type and shape, made from a
secret key: the same value always gets the same stand-in, anywhere in the
corpus, and different values get different ones.  A stand-in that another value
already has, or that stands in the corpus itself, is drawn again.  These
exceptions are settled by Spark over the distinct values.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.session import reliable_checkpoint

MOST_BROADCAST = 50_000
TRIES = 2  # attempts before surrogates get longer

#: Given names for stand-ins, by gender and script.
NAMES = {
    ("f", "latin"): "Alice Anna Carla Clara Diana Elena Emma Eva Hanna Ida Irene Julia Laura Lena Lina Maria Marta Mia Nina Nora Olivia Paula Rosa Sara Sofia Vera".split(),
    ("m", "latin"): "Adam Alex Anton Bruno Carl Daniel David Emil Erik Felix Hugo Ivan Jan Jonas Leo Luis Marco Martin Max Nico Oscar Paul Peter Simon Tom Victor".split(),
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Полина София".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Денис Иван Максим Михаил Олег Павел Роман".split(),
}
#: Family name endings and stems; a stand-in joins two stems and an ending.
STEMS = {"latin": "bel cor dal fen gar hol kar lin mar nor pel ros sal tor val wes".split(),
         "cyrillic": "бел вор гор дан кор лев мар нов пет рос сол тар".split()}
ENDINGS = {"latin": "er in man sen ton".split(), "cyrillic": {"f": ["ова", "ина"], "m": ["ов", "ин"]}}
#: Titles that announce a person's name, and the gender that they state.
TITLES = {"mr": "m", "herr": "m", "señor": "m", "sr": "m", "monsieur": "m", "господин": "m",
          "mrs": "f", "ms": "f", "miss": "f", "frau": "f", "señora": "f", "sra": "f", "madame": "f", "mme": "f",
          "госпожа": "f", **dict.fromkeys("dr prof doctor professor doktor доктор профессор".split(), "")}
#: Words with a capital that can follow a name without being part of it.
NO_NAMES = frozenset("""i he she it we you they the a an and or but if in on at to is was has
    sie er es wir ihr ihnen ich du der die das ein eine und aber wenn il elle nous vous ils le la les un une et mais
    él ella usted ustedes nosotros el los las y pero он она они мы вы я и но""".split())

PARTICLES = "van|von|de|den|der|del|di|da|la|le|zu|al"
KINDS = ("email", "secret", "address", "phone", "card", "social", "iban", "name")
#: Numbers are looked for only where this finds enough digits and separators.
NUMBERS = re.compile(r"[+(\d][\d ().+-]{6,}")
#: Group names give the kind; where patterns overlap, the first match stands.
NUMBER = re.compile(
    r"""(?P<address>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))
      | (?P<phone>\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)
        | \+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)
        | (?<!\w)(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)
        | (?<![\w.-])0\d{1,4}[ ]\d{5,8}(?![\w-]|[ .]\d))
      | (?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d))
      | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))""", re.X)
#: These start with few possible characters, so that a search skips plain text fast.
PATTERNS = [re.compile(p, re.X) for p in (
    r"""[=:]\s{0,3}["']?(?P<secret>[A-Za-z0-9_+/.-]{8,}={0,2})""",
    r"""(?P<secret>(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}))""",
    r"""(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))""",
    r"""Bearer[ ]+(?P<secret>[A-Za-z0-9_.~+/-]{8,}={0,2})""",
    # Up to four names, joined or with a particle between them.
    r"""(?P<title>Mrs?|Ms|Miss|Herr|Frau|Señora?|Sra?|Monsieur|Madame|Mme|Dr|Prof|Doctor|Professor|Doktor
        |Господин|Госпожа|Доктор|Профессор)\.?[ ](?P<name>NAME(?:[ ](?:(?:PARTICLE)[ ]){0,2}NAME){0,3})""".replace("PARTICLE", PARTICLES)
    .replace("NAME", r"(?:[^\W\d_a-zß-ÿа-я]['’])?[^\W\d_a-zß-ÿа-я][^\W\d_]+(?:[-'’][^\W\d_a-zß-ÿа-я][^\W\d_]+)*"),
    # A given name that is known needs no title.
    rf"""(?P<name>(?:{'|'.join(n for names in NAMES.values() for n in names if n != 'Max')})[ ][^\W\d_a-zß-ÿа-я][^\W\d_]{{2,}})(?!\w)""",
)]
#: The part of a mail address before the @ has at most 64 characters, and is looked for from there.
MAILBOX, DOMAIN = re.compile(r"[\w.%+-]+\Z"), re.compile(r"@[\w-]+(?:\.[\w-]+)+")
ADDRESS_6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]{2,36}(?![\w:])")
#: What stands between the parts of one name, after a given name and after a family name.
JOINED_GIVEN, JOINED = re.compile(rf"[-'’]|[ ](?:(?:{PARTICLES})[ ])*"), re.compile("[-'’]")
#: A word that may repeat a part of a name.
CAPITALISED = re.compile(r"(?<![^\W\d_])[^\W\d_a-zß-ÿа-я][^\W\d_]+")
SECRET_NAME = re.compile(r"(?:token|key|secret|password|passwd|pwd)[\"']?\s{0,3}$", re.I)


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def has_country_code(phone: str) -> bool:
    """Whether a number starts with +1, which its other mentions may leave out."""
    return phone.startswith("+1") and len(_digits(phone)) == 11


def normal_form(kind: str, value: str) -> str:
    """What mentions of one entity have in common: digits alone, or letters without case."""
    if kind == "phone" and has_country_code(value):
        return _digits(value)[1:]
    if kind in ("phone", "card", "social"):
        return _digits(value)
    if kind == "iban":
        return value.replace(" ", "")
    return value if kind == "secret" else value.casefold()


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) in text order: entities are named by kind and by normal form.

    A name after a title counts as a given and a family name, or as a family name alone.
    Wherever the text repeats one of them with a capital, it is found again.
    """
    found = [*_mail_addresses(text), *_addresses_6(text)]
    # Two characters more let a number's pattern see what follows it.
    searches = [NUMBER.finditer(text, m.start(), m.end() + 2) for m in NUMBERS.finditer(text)]
    searches += [pattern.finditer(text) for pattern in PATTERNS]
    for search in searches:
        for match in search:
            kind = match.lastgroup
            start, end = match.span(kind)
            before = match.start()
            if kind == "secret" and text[before] in "=:":
                if not SECRET_NAME.search(text, max(0, before - 14), before):
                    continue
            elif kind in ("secret", "iban", "name") and before and text[before - 1].isalnum():
                continue
            elif kind == "address" and any(int(x) > 255 for x in match[kind].split(".")):
                continue
            if kind == "name":
                end = start + len(_without_other_words(match[kind]))
                if end == start:
                    continue
                title, first = match.groupdict().get("title") or "", re.match(r"\w+", match[kind])[0]
                gender = TITLES.get(title.lower()) or ("m" if any(first in NAMES["m", s] for s in STEMS) else "f")
                found.append((start, end, f"name-{gender}", text[start:end].casefold()))
                continue
            found.append((start, end, kind, normal_form(kind, match[kind])))
    found.sort()
    kept: list[tuple[int, int, str, str]] = []
    for entity in found:
        if not kept or entity[0] >= kept[-1][1]:
            kept.append(entity)
    return _split_names(text, kept) if any(e[2].startswith("name") for e in kept) else kept


def _mail_addresses(text: str) -> Iterator[tuple[int, int, str, str]]:
    at = text.find("@")
    while at >= 0:
        mailbox, domain = MAILBOX.search(text[max(0, at - 64):at]), DOMAIN.match(text, at)
        if mailbox and domain:
            start = at - len(mailbox[0])
            yield start, domain.end(), "email", normal_form("email", text[start:domain.end()])
        at = text.find("@", at + 1)


def _addresses_6(text: str) -> Iterator[tuple[int, int, str, str]]:
    """IP addresses of version 6; a time or a ratio is none."""
    for match in ADDRESS_6.finditer(text) if "::" in text or text.count(":") > 6 else ():
        try:
            value = ipaddress.IPv6Address(match[0])
        except ValueError:
            continue
        groups = [g for g in match[0].split(":") if g]
        if len(groups) > 2 or max(map(len, groups), default=0) == 4:  # not a::b
            yield *match.span(), "address", str(value)


def _without_other_words(name: str) -> str:
    """A name up to the first word that only looks like a part of it."""
    kept = []
    for word in name.split(" "):
        if word[0].isupper() and word.casefold() in NO_NAMES:
            break
        kept.append(word)
    while kept and not kept[-1][0].isupper():
        kept.pop()
    return " ".join(kept)


def _split_names(text: str, found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """``found`` with names in parts, and with further mentions of these parts."""
    full: dict[int, str] = {}     # the kind of each part of a full name, by its place
    family: dict[str, str] = {}
    given: dict[str, str] = {}
    alone: dict[str, str] = {}
    for start, end, kind, _ in found:
        if kind.startswith("name"):
            last = text.rfind(" ", start, end) + 1 or start
            for part in CAPITALISED.finditer(text, start, end):
                word = part[0].casefold()
                if part.start() < last:
                    given.setdefault(word, f"name-given-{kind[-1]}")
                    full[part.start()] = f"name-given-{kind[-1]}"
                    continue
                # Only Cyrillic family names depend on the gender.
                own = kind if re.search("[а-яё]", word) else "name"
                (family if last > start else alone).setdefault(word, own)
                if last > start:
                    full[part.start()] = own
    kinds = alone | given | family
    out, at = [], 0
    for entity in [*(e for e in found if not e[2].startswith("name")), None]:
        for match in CAPITALISED.finditer(text, at, entity[0] if entity else len(text)):
            word = match[0].casefold()
            if word in kinds:
                out.append((*match.span(), full.get(match.start(), kinds[word]), word))
        if entity:
            out.append(entity)
            at = entity[1]
    return out


class Digits:
    """An endless keyed stream of numbers for one entity and attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self._seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest()
        self._pool, self._count = int.from_bytes(self._seed, "big"), 0

    def below(self, n: int) -> int:
        if self._pool < n << 32:
            self._count += 1
            self._pool = int.from_bytes(hashlib.sha256(self._seed + self._count.to_bytes(4, "big")).digest(), "big")
        self._pool, out = divmod(self._pool, n)
        return out


def passes_luhn(digits: str) -> bool:
    total = sum(int(c) if i % 2 == 0 else sum(divmod(int(c) * 2, 10)) for i, c in enumerate(reversed(digits)))
    return total % 10 == 0


def make_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A stand-in for a normal form, itself in normal form.

    After every ``TRIES`` attempts it is drawn from a larger space, so that there are always enough.
    """
    draw, longer = Digits(key, kind, value, attempt), attempt // TRIES
    if kind.startswith("name"):
        gender = kind[-1]
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        stems, endings = STEMS[script], ENDINGS[script]
        endings = endings[gender] if isinstance(endings, dict) else endings

        def pick(options: list[str]) -> str:
            return options[draw.below(len(options))]

        if "given" in kind:  # there are few names, so each attempt adds a stem
            return pick(NAMES[gender, script]).casefold() + "".join(pick(stems) for _ in range(attempt))
        return "".join(pick(stems) for _ in range(3 + longer)) + pick(endings)
    if kind == "email":
        local = "".join(chr(97 + draw.below(26)) if c.isalpha() else str(draw.below(10)) if c.isdigit() else c
                        for c in value.split("@")[0])
        return f"{local}.{draw.below(36**6):06d}@example.org"
    if kind == "address":
        if longer or ":" in value:  # version 6 addresses set aside for documentation
            return str(ipaddress.ip_address(int(ipaddress.ip_address("2001:db8::")) + draw.below(2**96)))
        # Version 4 addresses of the block set aside for benchmarks stay unroutable.
        return str(ipaddress.ip_address(int(ipaddress.ip_address("240.0.0.0")) + draw.below(2**28 - 1)))
    drawn = "".join(str(draw.below(10)) if "0" <= c <= "9" else chr(65 + draw.below(26)) if "A" <= c <= "Z"
                    else chr(97 + draw.below(26)) if "a" <= c <= "z" else c for c in value + "0" * longer)
    if kind == "card" and passes_luhn(value):
        drawn = next(d for d in (drawn[:-1] + str(i) for i in range(10)) if passes_luhn(d))
    if kind == "phone":  # the country code or first digit stays, so the number keeps its region
        drawn = value[:1] + drawn[1:]
    if kind == "iban":
        drawn = value[:2] + drawn[2:]
    return drawn


def in_format_of(shown: str, kind: str, surrogate: str) -> str:
    """Write a surrogate the way the text wrote the value: separators, or letter case."""
    if kind in ("phone", "card", "social", "iban"):
        rest = iter("1" + surrogate if kind == "phone" and has_country_code(shown) else surrogate)
        return "".join([next(rest) if c.isalnum() else c for c in shown] + list(rest))
    if kind == "secret":
        return surrogate
    if shown.isupper():
        return surrogate.upper()
    return surrogate.title() if kind.startswith("name") else surrogate


def _find_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {(kind, value) for text in batch.column(0).to_pylist() if text
                 for _, _, kind, value in find_entities(text)}
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found, strict=True)],
                                             names=["kind", "value"])


def _find_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[(kind, value) for _, _, kind, value in find_entities(t or "")] for t in batch.column(1).to_pylist()]
        at = [i for i, entities in enumerate(found) for _ in entities]
        flat = [e for entities in found for e in entities]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array([e[i] for e in flat], pa.string()) for i in (0, 1))],
            names=["_id", "kind", "value"])


def settle_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate will not do.

    ``entities`` holds distinct (kind, value) rows.  A surrogate must not equal
    any entity found, nor the surrogate of another one.  The smallest value keeps a
    contested surrogate; the others try again until all differ.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([make_surrogate(key, *r) for r in rows], pa.string())],
                names=["kind", "value", "attempt", "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    family = F.substring_index("kind", "-", 1)
    taken = entities.select(family.alias("family"), F.col("value").alias("surrogate"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = reliable_checkpoint(drawn.select("kind", "value", "attempt").mapInArrow(draw, schema))
        marked = drawn.withColumn("family", family)
        # The first holder is a minimum, combined before the shuffle: no surrogate's group is gathered.
        first = marked.groupBy("family", "surrogate").agg(
            F.min(F.struct("kind", "value")).alias("holder"), F.count(F.lit(1)).alias("n"))
        clash = (marked.join(first.where("n > 1"), ["family", "surrogate"])
                 .where(F.struct("kind", "value") != F.col("holder")).select("kind", "value")
                 .union(marked.join(taken, ["family", "surrogate"], "left_semi").select("kind", "value"))
                 .distinct().withColumn("again", F.lit(1)))
        clash = reliable_checkpoint(clash)
        if clash.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        drawn = drawn.join(clash, ["kind", "value"], "left").select(
            "kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_entities(text: str | None, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """The text with surrogates for its entities, and how many were replaced; a full name counts once."""
    if not text:
        return text, 0
    out, at, count, before = [], 0, 0, ""
    for start, end, kind, value in find_entities(text):
        joined = JOINED_GIVEN if before.startswith("name-given") else JOINED
        count += not (before.startswith("name") and kind.startswith("name") and joined.fullmatch(text, at, start))
        surrogate = make_surrogate(key, kind, value, attempts.get((kind, value), 0))
        out += [text[at:start], in_format_of(text[start:end], kind, surrogate)]
        at, before = end, kind
    return "".join([*out, text[at:]]), count


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", row_id: str = "doc_id",
                          most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """``row`` (the document's columns), ``clean`` and ``n_replaced``.

    Replaced are e-mail and IP addresses, telephone, card, account and social
    security numbers, secrets given as such, and names after a title, with all that repeats
    a part of them in the same text.  Null and empty
    texts stay as they are.

    Most surrogates follow from the key and the value alone.  The attempts of the others
    are broadcast if there are at most ``most_broadcast``; else each document gets
    its own by a join on ``row_id``.
    """
    entities = reliable_checkpoint(
        arrays.map_batches(docs.select(text), _find_distinct, "kind string, value string").distinct())
    retried = settle_collisions(entities, key)
    few = retried.limit(most_broadcast + 1).collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        {(r["kind"], r["value"]): r["attempt"] for r in few} if len(few) <= most_broadcast else {})
    own = F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>")
    source, original = docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    if len(few) > most_broadcast:
        named = arrays.map_batches(
            docs.select(F.col(row_id).alias("_id"), F.col(text).alias("_text")), _find_by_row,
            f"_id {docs.schema[row_id].dataType.simpleString()}, kind string, value string")
        lists = named.join(retried, ["kind", "value"]).groupBy("_id").agg(
            F.collect_set(F.struct("kind", "value", "attempt")).alias("_own"))
        source = docs.select(original.alias("_row"), F.col(row_id).alias("_key")).join(
            lists, F.col("_key").eqNullSafe(F.col("_id")), "left")
        original, own = F.col("_row"), F.col("_own")
    held = source.select(original.alias("_row"), own.alias("_own"))

    def compute():
        def apply(pairs: pa.Array) -> dict[str, pa.Array]:
            clean, counts = [], []
            for value, mine in zip(pairs.field(0).to_pylist(), pairs.field(1).to_pylist(), strict=True):
                attempts = {(a["kind"], a["value"]): a["attempt"] for a in mine} if mine else shared.value
                new, n = replace_entities(value, key, attempts)
                clean.append(new)
                counts.append(n)
            return {"clean": pa.array(clean, pa.string()), "n_replaced": pa.array(counts, pa.int64())}
        return apply

    replaced = arrays.add_columns(held, [("_row", text), ("_own",)],
                                  "clean string, n_replaced long", compute)
    return replaced.select(F.col("row._row").alias("row"), "clean", "n_replaced")
