"""Personal data in texts: patterns propose spans, checks confirm them, nearby words set the score.

Kinds: e-mail addresses, IPv4 addresses (each part at most 255), payment cards
(16 to 19 digits that pass the Luhn check), telephone numbers with a country
code (8 to 15 digits) and bank accounts (IBAN, by its country's length and its remainder
modulo 97). A span that fails its check is dropped. Words shortly before a span raise or lower
its score, as an address behind "version" is likely none; masking leaves out what scores low.

The patterns take time in proportion to the text, however it looks: long runs
of digits or letters are read once. Whole texts are searched; null counts as
empty. Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import blocks, read_table

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

#: Words that, up to CONTEXT characters before a span, make it likelier.
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write", "correo", "kontakt"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "credit", "payment", "tarjeta", "karte", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
CONTEXT = 40
#: Words there that speak against a span; one of the words above outweighs them.
DOUBT_WORDS = {
    "email": (),
    "ip": ("version", "release", "section", "chapter", "versión", "abschnitt"),
    "card": ("isbn", "serial", "tracking"),
    "phone": (),
    "iban": (),
}
#: Score of a confirmed span without such words, what a word adds, and what one that speaks against it takes away.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9}
CONTEXT_SCORE = 0.1
DOUBT_SCORE = 0.3
#: Score from which on spans are worth masking.
LIKELY = 0.5

#: Length of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits that starts no address is taken as a whole, so that it isn't read again from its second digit.
_IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
_REST = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in set(IBAN_LENGTHS.values())}

_FOUND = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN, its first four signs put last and letters read as 10 to 35, leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for found in _IBAN.finditer(text):
        length = IBAN_LENGTHS.get(found[1])
        rest = _REST[length].match(text, found.end()) if length else None
        if rest and mod_97(f"{found[0]}{rest[0]}".replace(" ", "")):
            yield found.start(), rest.end()


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdecimal())


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


_FINDERS = {
    "email": _emails,
    "ip": _matches(_IP, lambda m: "." in m and all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m.split("."))),
    "card": _matches(_CARD, lambda m: len(m) >= 16 and 16 <= len(d := _digits(m)) <= 19 and luhn(d)),
    "phone": _matches(_PHONE, lambda m: 8 <= len(_digits(m)) <= 15),
    "iban": _accounts,
}
_ANY_DIGIT = re.compile("[0-9]")


def spans_of(text: str) -> list[dict]:
    """The confirmed spans of a text, by kind and start."""
    found = []
    digit = _ANY_DIGIT.search(text)
    for kind in KINDS:
        if kind == "phone" and "+" not in text or kind not in ("email", "phone") and not digit:
            continue
        for start, end in _FINDERS[kind](text):
            near = text[max(0, start - CONTEXT) : start].lower()
            likelier = any(word in near for word in CONTEXT_WORDS[kind])
            doubtful = not likelier and any(word in near for word in DOUBT_WORDS[kind])
            score = round(BASE_SCORE[kind] + CONTEXT_SCORE * likelier - DOUBT_SCORE * doubtful, 2)
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span, or each group of overlapping ones, replaced by its kind in brackets."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += text[done : span["start"]], f"[{span['kind'].upper()}]"
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame, mask_from: float | None = None) -> DataFrame:
    """``documents`` with a column ``personal_data``: kind, start, end and score of every span.

    With ``mask_from``, text is also replaced by a copy in which the spans with at least that score are masked.
    Other columns stay; one named ``personal_data`` is replaced.
    """
    kept = documents.drop("personal_data")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column("text").to_pylist()
            found = [spans_of(text) if text else [] for text in texts]
            if mask_from is not None and any(found):
                texts = [masked(text, likely) if (likely := [s for s in spans if s["score"] >= mask_from]) else text for text, spans in zip(texts, found, strict=True)]
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))
            yield batch.append_column("personal_data", pa.array(found, pa.list_(_FOUND)))

    schema = kept.withColumn("personal_data", F.lit(None).cast(_SPANS)).schema
    return kept.mapInArrow(searched, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of a folder.

    ``base_sha256`` covers the four kinds that are counted; ``spans`` lists all, and ``scores`` has the score of each.
    """
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans, base = F.col("personal_data"), KINDS[:4]
    return found.select(
        "doc_id",
        *(_count(spans, kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(F.filter(spans, lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.col("personal_data.score").alias("scores"),
    )
