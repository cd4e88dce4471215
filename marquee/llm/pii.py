"""Personal data: patterns propose spans, checksums and ranges confirm them, and words
nearby raise or lower their scores.

E-mail addresses, IP addresses, payment cards, phone numbers and IBANs are found in whole
texts.  Every confirmed span is reported whatever its score; the score tells how sure the
finding is, for callers that redact only above a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import documents, in_slices

KINDS = ("email", "ip", "card", "phone", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits either matches from its first digit or not at all, so a search never has
# to start inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){11}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

#: Words that make a span of a kind likelier, and words that make any span less likely.
_FOR = {
    "email": r"e-?mail|contact|write|mail|correo|courriel|kontakt",
    "ip": r"\bip\b|address|server|host|login|adresse|direcci",
    "card": r"card|visa|master|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|call|tel\b|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
}
_FOR = {kind: re.compile(words, re.I) for kind, words in _FOR.items()}
_AGAINST = re.compile(r"version|example|sample|order|invoice|isbn|serial|release", re.I)
#: Characters on either side that count as nearby.
NEARBY = 40
_BASE = {"email": 0.8, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}


def passes_luhn(digits: str) -> bool:
    """Payment card checksum: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """IBAN checksum: with letters as numbers, the rest after division by 97 is one."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _spans(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    if _LONG_NUMBER.search(text):
        for found in _CARD.finditer(text):
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *found.span()
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                yield "phone", *found.span()
    for found in _IBAN.finditer(text):
        if 15 <= len(code := found[0].replace(" ", "")) <= 34 and passes_mod_97(code):
            yield "iban", *found.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """How sure a confirmed span is, from 0 to 1."""
    around = text[max(0, start - NEARBY): start] + " " + text[end: end + NEARBY]
    change = 0.15 * bool(_FOR[kind].search(around)) - 0.3 * bool(_AGAINST.search(around))
    return round(min(1.0, _BASE[kind] + change), 2)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``found``, an array of (kind, start, end,
    value, score), by start and then kind in the order of ``KINDS``.

    Positions count characters (code points); ``end`` is exclusive.  Spans of one kind
    never overlap, spans of different kinds may.  A text without personal data has an
    empty array."""
    texts = documents(docs, id_col, text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                      ("value", pa.string()), ("score", pa.float64())])
    order = {kind: i for i, kind in enumerate(KINDS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = []
            for value in batch.column("text"):
                text = value.as_py()
                spans = sorted(_spans(text), key=lambda s: (s[1], order[s[0]]))
                found.append([{"kind": kind, "start": a, "end": b, "value": text[a:b],
                               "score": score(text, kind, a, b)} for kind, a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.list_(span))], [id_col, "found"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"`{id_col}` {kind}, found array<struct<kind: string, start: bigint, "
                                 "end: bigint, value: string, score: double>>")


def count_of(found: str, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def joined_spans(found: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, joined by commas."""
    chosen = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
