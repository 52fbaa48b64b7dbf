"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

``find_spans`` works on one text; ``personal_data`` is the same as a column
function.  Spans are given in code points with an exclusive end.  A null or
empty text has no spans.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")

# Words that make a finding likelier when they stand near it.
CONTEXT = {
    "email": {"email", "mail", "e-mail", "contact", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "karte", "tarjeta", "carte"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "telephone"},
    "iban": {"iban", "account", "bank", "konto", "cuenta", "compte"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
    "local_phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "telephone"},
}
# The score a confirmed pattern starts from; a context word adds CONTEXT_WEIGHT.
# The first four kinds are confirmed by their own checks and always kept.
START_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.45, "local_phone": 0.35}
CONTEXT_WEIGHT = 0.2
CONTEXT_CHARS = 48
KEEP_SCORE = 0.5

_ANY = re.compile(r"[0-9@]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind and the possessive digits keep the search linear on long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an account number leaves remainder 1 modulo 97, with letters read as 10 to 35."""
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """Leftmost non-overlapping addresses, found from each @ outwards so that long runs are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))


def _proposed(text: str):
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or "0") <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn_valid(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if iban_valid(m[0]):
            yield "iban", *m.span()
    if "-" in text:
        yield from (("ssn", *m.span()) for m in _SSN.finditer(text))
    yield from (("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text))


def find_spans(text: str | None) -> list[dict]:
    """Personal data in ``text`` by start, then kind in the order of ``KINDS``: kind, start, end and score."""
    if not text or not _ANY.search(text):
        return []
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = START_SCORE[kind] + CONTEXT_WEIGHT * any(w.lower() in CONTEXT[kind] for w in _WORD.findall(near))
        if kind in KINDS[:4] or score >= KEEP_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": min(1.0, score)})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"]), s["end"]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def personal_data(text: Column) -> Column:
    """An array of the spans that :func:`find_spans` gives for each whole text."""

    @arrow_udf("array<struct<kind:string,start:long,end:long,score:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t) for t in texts.to_pylist()], _SPANS)

    return spans(text)
