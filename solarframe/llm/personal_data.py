"""Find personal data: e-mail and IP addresses, card and phone numbers, links, secrets and accounts.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs, digits, link schemes and the cue
words that stand before a secret or an account number. At each anchor a small deterministic parser expands
to the boundaries of the item and validates it.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "secret", "account")
BASE_KINDS = KINDS[:4]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)\]]")
SECRET_VALUE = re.compile(r"[\"']?\s*+[:=]\s*+[\"']?([A-Za-z0-9_+/.=-]{8,})")
ACCOUNT_VALUE = re.compile(r"\s*+(?:(?:no|number|nr)\b\.?\s*+)?(?:[:=#]\s*+)?([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})\b")

SCHEMES = ("http://", "https://", "ftp://")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key", "access_key")
ACCOUNT_CUES = ("iban", "account", "ssn", "passport")


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for char in "0123456789":
        found.add_word(char, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for kind, words in (("url", SCHEMES), ("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for word in words:
            for spelling in {word, word.upper(), word.capitalize()}:
                found.add_word(spelling, (kind, len(spelling)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all items in code points, end exclusive, by start and then by kind.

    Items of one kind never overlap; the leftmost wins. An item that fails its check is dropped, and the
    search goes on behind it.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, match: re.Match | None, valid: bool = True, group: int = 0) -> None:
        if match:
            done[kind] = match.end(group)
            if valid:
                spans.append((match.start(group), match.end(group), kind))

    for last, (anchor, length) in anchors().iter(text):
        start, end = last + 1 - length, last + 1
        if anchor == "digit":
            if start >= done["ip"] and (start == done["ip"] or not "0" <= text[start - 1] <= "9"):
                if match := IP.match(text, start):
                    take("ip", match, all(len(x) < 4 and int(x or 0) < 256 for x in (x.lstrip("0") for x in match[0].split("."))))
            if start >= done["card"]:
                if match := CARD.match(text, start):
                    digits = match[0].replace(" ", "").replace("-", "")
                    take("card", match, 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            first = start
            while first > done["email"] and text[first - 1] in LOCAL_CHARS:
                first -= 1
            if first < start and (match := DOMAIN.match(text, end)):
                done["email"] = match.end()
                spans.append((first, match.end(), "email"))
        elif anchor == "plus":
            if start >= done["phone"] and (match := PHONE.match(text, start)):
                take("phone", match, 10 <= sum("0" <= x <= "9" for x in match[0]) <= 15)
        elif start >= done[anchor]:
            if anchor == "url":
                if match := URL_REST.match(text, end):
                    done["url"] = match.end()
                    spans.append((start, match.end(), "url"))
            else:
                take(anchor, (SECRET_VALUE if anchor == "secret" else ACCOUNT_VALUE).match(text, end), group=1)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def personal_data(text: Column) -> Column:
    """The items in a text as an array of ``start``, ``end`` (code points, end exclusive) and ``kind``,
    ordered by start. A null or empty text has none."""
    place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(x.as_py() or "")] for x in texts]
        return pa.array(found, pa.list_(place))

    return spans(text)
