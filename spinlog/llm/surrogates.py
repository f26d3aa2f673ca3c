"""Replacement of personal data and credentials by surrogates of the same kind and form.

A keyed hash draws each surrogate from the value it replaces, so one person's mail address or number
becomes the same surrogate in every document, and nothing can be led back without the key. Surrogates
are checked over the whole corpus: none may stand for two values or equal a value that occurs. Values
that lose such a collision are drawn again.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize, ship_by_value

# Given names that mark a person, by the gender their surrogates keep.
FEMALE = frozenset(
    "Alice Amanda Amy Angela Anna Barbara Carol Catherine Charlotte Christine Claire Deborah Diana Elizabeth Emily Emma "
    "Eva Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucy Margaret Maria Mary Michelle Monika Nancy "
    "Olivia Patricia Petra Rachel Rebecca Sandra Sarah Sofia Sophie Susan Ursula Анна Елена Мария Наталья Ольга Татьяна".split())
MALE = frozenset(
    "Alexander Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward Eric Francisco Frank George Hans "
    "Henry Jack Jacques James Jean John Jonathan Jose José Joseph Juan Jürgen Kevin Klaus Luis Manuel Mark Martin Michael "
    "Miguel Patrick Paul Peter Philip Pierre Richard Robert Stefan Stephen Steven Thomas William Wolfgang Александр Алексей "
    "Андрей Дмитрий Иван Сергей".split())
FEMALE_TITLES = ("Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Mme", "Frau", "Señora", "Sra.", "г-жа")
MALE_TITLES = ("Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "г-н")
OTHER_TITLES = ("Dr.", "Prof.", "Professor")

CAPITALISED = r"[^\W\d_a-zà-öø-ÿа-я]['’]?[^\W\d_]+(?:-[^\W\d_]+)?"
LETTERS = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
COMPOUND = re.compile(r"(?<!\w)[^\W\d_]+(?:['’-][^\W\d_]+)+(?!\w)")
STREET = r"(?:Street|St\.|Avenue|Ave\.|Road|Rd\.|Lane|Ln\.|Drive|Boulevard|Blvd\.|Court|Square|Terrace|Crescent)"
PERSON = re.compile(
    r"\b(?:(?P<title>" + "|".join(map(re.escape, (*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES))) + r")[  ]+"
    r"(?P<names>" + CAPITALISED + r"(?:[  ]" + CAPITALISED + r")?)"
    r"|(?P<given>" + "|".join(sorted(FEMALE | MALE)) + r")[  ](?P<family>" + CAPITALISED + r"))(?!\w|[  ]" + STREET + ")")
# Phrases that a person's full name follows, whatever the name.
INTRODUCED = re.compile(
    r"(?:\b(?:[Mm]y name is|[Ss]igned by|(?:[Nn]ame|[Cc]ontact|[Aa]ttn|[Pp]atient|[Cc]ustomer|[Ee]mployee|[Tt]enant):)[  ]{1,3}"
    r"|\b(?:[Rr]egards|[Ss]incerely|[Mm]it freundlichen Grüßen|[Cc]ordialement|[Ss]aludos),?\s{1,4})"
    r"(?P<names>" + CAPITALISED + "[  ]" + CAPITALISED + r")(?!\w)")
# A capitalised word or title before another capitalised word: only such places can hold a person.
BEFORE_NAME = re.compile(r"(?<!\w)([A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]*\.?|г-н|г-жа)[  ]+(?=[A-ZÀ-ÖØ-ÞА-ЯЁ])")
NAME_STARTS = FEMALE | MALE | {*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES}
# Words that follow a name in headings ("Mary The Queen") but are no names where they stand alone.
NO_NAMES = frozenset("the and or of in on at to for from with by as is was he she it they we you this that der die das und ist im am "
                     "le la les el los las et est de du des en un una une ein eine es il в и на не он она это".split())
DIGIT = re.compile("[0-9]")
EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}(?![\w-])")
# Runs of digit groups, and where in them a number can start.
NUMBER = re.compile(r"(?<!\w)(?<!\d\.)(?:[+(]?\d(?:[ ().-]{0,2}\d){6,}|\d{1,3}(?:\.\d{1,3}){3})(?!\w)")
GROUP = re.compile(r"(?<=[ (-])[+(]?\d")
IPV6 = re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?!\w|:\w)")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Keys that providers mark by a prefix, and signed tokens of three parts.
ACCESS_KEY = re.compile(
    r"(?<![\w-])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|github_pat_\w{40,}|AIza[\w-]{35}|xox[abprs]-[\w-]{20,}"
    r"|[sr]k_live_[0-9A-Za-z]{16,}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,})(?![\w-])")
KEY_PREFIX = re.compile(r"gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_live_|.{4}")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----([^-]+)")
CREDENTIAL = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?=[^\s\"']*\d)([^\s\"',;]{8,})")
# Without a digit a value is only taken for a secret between quotes.
PASSPHRASE = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}([\"'])([^\s\"'\d]{8,})\1")
ADDRESS = re.compile(r"\b\d{1,5}[a-zA-Z]?[  ](?:" + CAPITALISED + "[  ]){1,3}" + STREET + r"(?!\w)"
                     r"|\b[A-ZÄÖÜ][a-zäöüß]+(?:straße|strasse|weg|platz|allee|gasse)[  ]\d{1,4}[a-z]?\b")
# Forms of digit groups; anything else that NUMBER finds, and cards that fail the Luhn test, are left alone.
NUMBER_KINDS = (
    ("ip", re.compile(r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)")),
    ("card", re.compile(r"[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}([ -]?)\d{6}\2\d{5}")),
    ("ssn", re.compile(r"\d{3}-\d{2}-\d{4}")),
    ("phone", re.compile(r"\+\d[\d ().-]{7,20}\d|\(\d{2,5}\)[ -]?\d{3,4}[ .-]?\d{3,4}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}")),
)
CARD = tuple(x for x in NUMBER_KINDS if x[0] == "card")
OTHER_NUMBERS = tuple(x for x in NUMBER_KINDS if x[0] != "card")
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}
CONSONANTS = {"latin": "bdfghklmnprstvz", "cyrillic": "бвгдзклмнпрст"}
GIVEN_ENDINGS = {("latin", "f"): "a", ("latin", "m"): "o", ("cyrillic", "f"): "а", ("cyrillic", "m"): "й"}


@dataclass(frozen=True)
class Mention:
    """A value in a text: its span, its kind, and the form that all spellings of the value share."""

    start: int
    end: int
    kind: str
    value: str


def _names(match: re.Match) -> Iterator[Mention]:
    """The given and family names of a person, each a value of its own: "Mr. Smith" is John Smith's too."""
    title, given = (match.groupdict().get(x) for x in ("title", "given"))
    words = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\s ]+", match["names"] or f"{given} {match['family']}")]
    base = match.start("names") if match["names"] else match.start("given")
    first = words[0][2] if len(words) > 1 else None
    gender = "f" if title in FEMALE_TITLES or first in FEMALE else "m" if title in MALE_TITLES or first in MALE else "m"
    for i, (start, end, word) in enumerate(words):
        script = "cyrillic" if re.search("[а-яё]", word.lower()) else "latin"
        kind = f"given-{script}-{gender}" if first and i == 0 else f"family-{script}"
        yield Mention(base + start, base + end, kind, word.lower())


def _bare_names(text: str, names: list[Mention]) -> Iterator[Mention]:
    """Other places of a text that have a person's given or family name alone, as in "Jones said"."""
    kinds = {x.value: x.kind for x in reversed(names) if x.value not in NO_NAMES}
    for form in (LETTERS, COMPOUND) if kinds else ():
        for m in form.finditer(text):
            value = m[0].lower()
            if value in kinds and m[0][0].isupper():
                yield Mention(m.start(), m.end(), kinds[value], value)


def find_mentions(text: str) -> list[Mention]:
    """Personal data and credentials in a text, in order and without overlaps."""
    found: list[Mention] = []
    if "@" in text:
        found += [Mention(m.start(), m.end(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    found += [Mention(m.start(), m.end(), "access-key", m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [Mention(m.start(2), m.end(2), "credential", m[2]) for m in PASSPHRASE.finditer(text)]
    found += [Mention(m.start(1), m.end(1), "credential", m[1]) for m in PRIVATE_KEY.finditer(text)]
    if DIGIT.search(text):
        found += [Mention(m.start(1), m.end(1), "credential", m[1]) for m in CREDENTIAL.finditer(text)]
        found += [Mention(m.start(), m.end(), "address", m[0].replace("\u00a0", " ")) for m in ADDRESS.finditer(text)]
        found += _ipv6(text)
        found += [Mention(m.start(), m.end(), "iban", m[0].replace(" ", "")) for m in IBAN.finditer(text)]
        for m in NUMBER.finditer(text):
            found += _numbers(text, m.start(), m.end())
    people = [*PERSON.finditer(text)] if not NAME_STARTS.isdisjoint(BEFORE_NAME.findall(text)) else []
    people += INTRODUCED.finditer(text)
    if people:
        for m in people:
            found += _names(m)
        found += _bare_names(text, [x for x in found if x.kind.startswith(("given", "family"))])
    out: list[Mention] = []
    for mention in sorted(found, key=lambda x: (x.start, -x.end)):
        if not out or mention.start >= out[-1].end:
            out.append(mention)
    return out


def _ipv6(text: str) -> Iterator[Mention]:
    """Full and shortened addresses; a colon after one is not part of it."""
    for m in IPV6.finditer(text):
        address = m[0][:-1] if re.search("[^:]:$", m[0]) else m[0]
        try:
            ipaddress.IPv6Address(address)
        except ValueError:
            continue
        if DIGIT.search(address) or "::" not in address:
            yield Mention(m.start(), m.start() + len(address), "ipv6", address.lower())


def _form_at(text: str, start: int, end: int, kinds: tuple) -> Mention | None:
    """The number of one of the ``kinds`` that starts at a place, if it ends with a group of digits."""
    for kind, form in kinds:
        m = form.match(text, start, end)
        if m and not re.match(r"\w", text[m.end():m.end() + 1]):
            digits = re.sub(r"\D", "", m[0])
            if kind != "card" or check_digit(digits[:-1]) == digits[-1]:
                return Mention(m.start(), m.end(), kind, m[0] if kind == "ip" else digits[-10:] if kind == "phone" else digits)
    return None


def _forms_within(text: str, start: int, end: int, kinds: tuple) -> Iterator[Mention]:
    """Numbers of the ``kinds`` that start at any group of a run; only cards, which have a check digit, do so after a hyphen."""
    at: int | None = start
    while at is not None and at < end:
        mention = _form_at(text, at, end, kinds) if at == start or text[at - 1] != "-" or kinds == CARD else None
        if mention:
            yield mention
        following = GROUP.search(text, mention.end if mention else at + 1, end)
        at = following.start() if following else None


def _numbers(text: str, start: int, end: int) -> Iterator[Mention]:
    """Numbers of a known form within a run of digit groups: cards, then others between them."""
    for card in _forms_within(text, start, end, CARD):
        yield from _forms_within(text, start, card.start, OTHER_NUMBERS)
        yield card
        start = card.end
    yield from _forms_within(text, start, end, OTHER_NUMBERS)


class Surrogates:
    """Draws surrogates under a secret key. A value's ``attempt`` is 0 until a collision asks for another."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def digest(self, kind: str, value: str) -> bytes:
        """A name for a value that does not reveal it."""
        return hashlib.blake2b(f"{kind}\0{value}".encode(errors="replace"), key=self.key, digest_size=16).digest()

    def _random(self, *parts: object) -> Iterator[int]:
        for block in range(1 << 30):
            yield from hashlib.blake2b("\0".join(map(str, (*parts, block))).encode(errors="replace"), key=self.key).digest()

    @staticmethod
    def _same_form(value: str, random: Iterator[int]) -> str:
        """Letters for letters and digits for digits; hexadecimal text stays hexadecimal."""
        letters = "abcdef" if re.fullmatch(r"[0-9a-f:]+", value) else "abcdefghijklmnopqrstuvwxyz"
        out = []
        for char in value:
            if char.isdigit():
                out.append(str(1 + next(random) % 9 if char != "0" and not out else next(random) % 10))
            elif char.isalpha():
                letter = letters[next(random) % len(letters)]
                out.append(letter.upper() if char.isupper() else letter)
            else:
                out.append(char)
        return "".join(out)

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate's common form, as :class:`Mention` has it. Names and mail addresses grow with attempts."""
        random = self._random(kind, value, attempt)
        if kind == "email":
            name, _, domain = value.partition("@")
            place = self._random("domain", domain)
            host = "".join(CONSONANTS["latin"][next(place) % 15] + VOWELS["latin"][next(place) % 5] for _ in range(3))
            more = "".join(str(next(random) % 10) for _ in range(2 * attempt))
            return f"{self._same_form(name, random)}{more}@{host}.example.{('com', 'net', 'org')[next(place) % 3]}"
        if kind == "ip":
            spans = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
            return ".".join(str(low + next(random) % (high - low + 1)) for low, high in (spans[len(x)] for x in value.split(".")))
        if kind == "card":
            digits = value[0] + self._same_form(value[1:-1], random)
            return digits + check_digit(digits)
        if kind == "access-key":
            prefix = KEY_PREFIX.match(value)[0]
            return prefix + self._same_form(value[len(prefix):], random)
        if kind == "address":
            # House numbers keep their form; the street gets a new name and keeps its type.
            name = "".join(CONSONANTS["latin"][next(random) % 15] + VOWELS["latin"][next(random) % 5] for _ in range(4 + attempt))
            first, *_, last = value.split(" ")
            if first[0].isdigit():
                return f"{self._same_form(first, random)} {name.capitalize()} {last}"
            return f"{name.capitalize()}{re.search('(?:straße|strasse|weg|platz|allee|gasse)$', first)[0]} {self._same_form(last, random)}"
        if kind == "iban":
            return value[:2] + self._same_form(value[2:], random)
        if kind.startswith(("given", "family")):
            part, script, *gender = kind.split("-")
            syllables = [CONSONANTS[script][next(random) % len(CONSONANTS[script])] + VOWELS[script][next(random) % 5]
                         for _ in range(3 + attempt)]
            if part == "given":
                return "".join(syllables)[:-1] + GIVEN_ENDINGS[script, gender[0]] if gender[0] == "f" or script == "latin" \
                    else "".join(syllables) + GIVEN_ENDINGS[script, "m"]
            endings = {"latin": ("n", "r", "s"), "cyrillic": ("ва",) if value.endswith("а") else ("в", "н")}[script]
            return "".join(syllables) + endings[next(random) % len(endings)]
        return self._same_form(value, random)


def check_digit(digits: str) -> str:
    """The digit that makes a card number pass the Luhn test."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def in_form_of(original: str, mention: Mention, surrogate: str) -> str:
    """Write a surrogate as the original was written: separators, country code and capitals stay."""
    if mention.kind in ("phone", "card", "ssn", "iban"):
        characters, out = list(surrogate), []
        for char in reversed(original):
            out.append(characters.pop() if char.isalnum() and characters else char)
        return "".join(reversed(out))
    if mention.kind.startswith(("given", "family")):
        return surrogate.upper() if original.isupper() else surrogate[0].upper() + surrogate[1:]
    return surrogate.upper() if original.isupper() and mention.kind == "email" else surrogate


def _mentioned(docs: DataFrame, key: bytes) -> DataFrame:
    """Values of each document and the surrogates drawn for them, as keyed digests; ``attempts`` may ask for others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            rows = []
            for doc_id, text, attempts in zip(*batch.columns, strict=True):
                asked = dict(attempts.as_py() or ())
                for kind, value in {(m.kind, m.value) for m in find_mentions(text.as_py() or "")}:
                    name = surrogates.digest(kind, value)
                    attempt = asked.get(name, 0)
                    rows.append((doc_id.as_py(), name, surrogates.digest(kind, surrogates.draw(kind, value, attempt)), attempt))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int32()), strict=True)],
                                             ["doc_id", "value", "surrogate", "attempt"])

    return docs.select("doc_id", "text", "attempts").mapInArrow(run, "doc_id long, value binary, surrogate binary, attempt int")


def _attempts(mentions: DataFrame) -> DataFrame:
    """Per document, the values that need another attempt than the first."""
    return (mentions.where("attempt > 0").groupBy(F.col("doc_id").alias("redrawn_id"))
            .agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("attempts")))


def _without_collisions(docs: DataFrame, key: bytes) -> DataFrame:
    """Values to draw again, per document, after which all surrogates differ from each other and from all values."""
    none = F.lit(None).cast("map<binary,int>")
    mentions = materialize(_mentioned(docs.withColumn("attempts", none), key), "mentions")
    while True:
        drawn = mentions.select("value", "surrogate").distinct()
        shared = drawn.groupBy("surrogate").agg(F.min("value").alias("holder"), F.count("*").alias("values")).where("values > 1")
        lost = (drawn.join(shared, "surrogate").where("value <> holder").select("value")
                .union(drawn.join(drawn.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi").select("value")))
        lost = materialize(lost.distinct(), "colliding_surrogates")
        if lost.isEmpty():
            return materialize(_attempts(mentions), "redrawn_surrogates")
        raised = mentions.join(lost, "value", "left_semi").withColumn("attempt", F.col("attempt") + 1)
        changed = materialize(_attempts(mentions.join(lost, "value", "left_anti").unionByName(raised)), "redrawn_surrogates")
        affected = docs.join(changed, F.col("doc_id") == F.col("redrawn_id")).select("doc_id", "text", "attempts")
        mentions = materialize(mentions.join(changed, F.col("doc_id") == F.col("redrawn_id"), "left_anti")
                               .unionByName(_mentioned(affected, key)), "mentions")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite every ``text`` with surrogates: ``doc_id``, ``text``, ``n_replaced`` and ``kinds``.

    Texts without such values come back unchanged, null as null. Every input row gives one output row. The
    same key gives the same surrogates over the same corpus. Rows without an id take part in the collision
    check, but keep first draws. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, counts, kinds = [], [], []
            for text, attempts in zip(batch.column(1), batch.column(2), strict=True):
                text, asked = text.as_py(), dict(attempts.as_py() or ())
                mentions, pieces, at = find_mentions(text or ""), [], 0
                for m in mentions:
                    drawn = surrogates.draw(m.kind, m.value, asked.get(surrogates.digest(m.kind, m.value), 0))
                    pieces += [text[at:m.start], in_form_of(text[m.start:m.end], m, drawn)]
                    at = m.end
                texts.append("".join([*pieces, text[at:]]) if mentions else text)
                counts.append(len(mentions))
                kinds.append(sorted({m.kind.split("-")[0] for m in mentions}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32()), pa.array(kinds, pa.list_(pa.string()))],
                ["doc_id", "text", "n_replaced", "kinds"])

    redrawn = _without_collisions(rows, key)
    return (rows.join(redrawn, F.col("doc_id") == F.col("redrawn_id"), "left").select("doc_id", "text", "attempts")
            .mapInArrow(run, "doc_id long, text string, n_replaced int, kinds array<string>"))


ship_by_value(__name__)
