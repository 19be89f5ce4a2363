"""Personal data in texts: anchors found by one automaton, expanded by local parsers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; the first four come first in every result.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "ssn")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIGIT_RUN = re.compile(r"[0-9]+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
IBAN = re.compile(r"(?i)iban[:#]? {0,2}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
SSN = re.compile(r"(?i)(?:ssn|social security number)[:#]? {0,2}([0-9]{3}-[0-9]{2}-[0-9]{4})\b")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check-sum rule of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_is_valid(text: str) -> bool:
    """The mod-97 rule of international bank account numbers."""
    s = text.replace(" ", "").upper()
    return 15 <= len(s) <= 34 and int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def anchors():
    """The automaton of everything that can begin or sit inside a span."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789"):
        found.add_word(cue, cue)
    for word in ("iban", "ssn", "social"):  # in every mix of cases
        for cue in map("".join, product(*zip(word, word.upper()))):
            found.add_word(cue, cue)
    found.make_automaton()
    return found


def find_spans(text: str, automaton) -> list[Span]:
    """All spans of one text, by kind and then start; positions in code points, ends exclusive.

    Within a kind, spans are those of a left-to-right scan without overlaps: a
    candidate that fails its check still uses up its characters.
    """
    spans: list[Span] = []
    used = dict.fromkeys(("email", "ip", "card", "phone"), 0)
    for last, cue in automaton.iter(text):
        if cue.isdigit():
            if last >= used["card"]:
                m = DIGIT_CHAIN.match(text, last)
                used["card"] = m.end() if m else last + 1
                if m:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", last, m.end()))
            if last >= used["ip"]:
                m = ADDRESS.match(text, last)
                used["ip"] = (m or DIGIT_RUN.match(text, last)).end()
                if m and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                    spans.append(("ip", last, m.end()))
        elif cue == "@":
            m, start = DOMAIN.match(text, last), last
            if m:
                while start > used["email"] and text[start - 1] in LOCAL:
                    start -= 1
                if start < last:
                    used["email"] = m.end()
                    spans.append(("email", start, m.end()))
        elif cue == "+":
            if last >= used["phone"] and (m := PHONE.match(text, last)):
                used["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append(("phone", last, m.end()))
        elif cue == "://":
            if m := USER_INFO.match(text, last - 2):
                spans.append(("login", m.start(1), m.end(1)))
        else:
            start = last + 1 - len(cue)
            if cue.lower() == "iban" and (m := IBAN.match(text, start)) and iban_is_valid(m[1]):
                spans.append(("iban", m.start(1), m.end(1)))
            elif m := SSN.match(text, start):
                spans.append(("ssn", m.start(1), m.end(1)))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _each(function, arrow_type, returns: str, text: Column | str) -> Column:
    @F.arrow_udf(returns)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = anchors()
        for texts in batches:
            yield pa.array([function(t.as_py(), automaton) for t in texts], arrow_type)

    return of(text)


def personal_data_spans(text: Column | str) -> Column:
    """Spans (kind, start, end) of personal data in a text column; none for null or empty text.

    Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn), phone numbers
    with a country code, logins inside URLs, and account and social security
    numbers that follow a cue and pass their own check.  Digit runs of any
    length are read; a part of an address may have any number of leading zeros.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans(value, automaton):
        return [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(value or "", automaton)]

    return _each(spans, span, SPAN_TYPE, text)


def redact_personal_data(text: Column | str) -> Column:
    """The text column with personal data replaced by ``[KIND]``; null stays null."""

    def clean(value, automaton):
        return None if value is None else redact(value, find_spans(value, automaton))

    return _each(clean, pa.string(), "string", text)
