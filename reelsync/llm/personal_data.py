"""Find e-mail addresses, IP addresses, card and phone numbers, also when they are disguised.

Plain forms are found in the text as it is. A transducer then rewrites usual
disguises (look-alike letters and foreign digits, spelled-out digits, "at" and
"dot" in brackets or as plain words), each on its own, and keeps for every
rewritten character the span of the source it stands for. What is found in the
rewritten text and rests on a rewritten character is mapped back to the source
text. A plain "at" is only rewritten before a name with a disguised dot, as
prose is full of places "at example.com".
"""

from __future__ import annotations

import hashlib
import re
import string
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import DataFrame

from reelsync.llm.frames import map_values

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# a run of digits that begins no address is consumed whole, so long runs cost linear time
IP = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABESIJKMHOPCTYXaesijopcyxABEZHIKMNOPTYXo"))
NUMBERS = {word: str(digit) for digit, word in enumerate(
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))}
_NUMBER = f"(?:{'|'.join(NUMBERS)})"
BRACKETED = re.compile(r"[\[({<]\x20?(at|dot|@|\.)\x20?[\])}>]\x20?", re.I | re.A)
_DOT = r"(?:\x20dot\x20|\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?)"
# digits in words and figures, with what may stand between the digits of a number or an address
_DIGITS = f"(?:{_NUMBER}(?![a-z0-9@_])|[0-9]++(?![a-z@_]))"
SPELLED = re.compile(rf"(?<![a-z0-9@_])(?:plus[ -]+)?{_DIGITS}(?:(?:{_DOT}|[ ().-]{{1,3}}){_DIGITS})++", re.I | re.A)
NUMBER_INSIDE = re.compile(_NUMBER, re.A)
NUMBER_WORD = re.compile(rf"plus[ -]+|{_NUMBER}(?:[ -]+(?={_NUMBER}(?![a-z0-9@_])))?", re.I | re.A)
AT = re.compile(rf"(?<=[a-z0-9])\x20at\x20(?=[a-z0-9.-]++{_DOT}[a-z0-9])", re.I | re.A)
DOT = re.compile(r"(?<=[a-z0-9\])}>])\x20dot\x20(?=[a-z0-9])", re.I | re.A)


def foreign_characters() -> dict[str, str]:
    """Single characters and their plain form: look-alikes, decimal digits and full-width forms."""
    plain = {chr(code): str(unicodedata.decimal(chr(code))) for code in range(128, sys.maxunicode + 1)
             if unicodedata.decimal(chr(code), None) is not None}
    return plain | {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)} | LOOK_ALIKES


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(DOUBLED[int(digit)] for digit in digits[-2::-2])
    return total % 10 == 0


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Plain forms as (kind, start, end), leftmost and without overlap per kind, by kind and start."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                spans.append(("email", start, domain.end()))
                done = domain.end()
        at = text.find("@", max(at + 1, done))
    for match in IP.finditer(text):
        if match[1]:
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = NOT_DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


class Transducer:
    """Rewrites disguises and remembers where each rewritten character came from."""

    def __init__(self):
        self.plain = foreign_characters()

    def edits(self, text: str) -> list[tuple[int, int, str]]:
        """Replacements (start, end, new character) of the source, by start and without overlap."""
        found = []
        foreign = self.plain.keys() & set(text) if not text.isascii() else ()
        if foreign:
            found += [(*match.span(), self.plain[match[0]]) for match in re.finditer(f"[{''.join(foreign)}]", text)]
        lower = text.lower()
        if NUMBER_INSIDE.search(lower):
            for run in SPELLED.finditer(text):
                words = list(NUMBER_WORD.finditer(text, *run.span()))
                if any(word[0][:4].lower() != "plus" for word in words):
                    found += [(*word.span(), NUMBERS.get(re.split("[ -]", word[0].lower())[0], "+")) for word in words]
        if any(bracket in text for bracket in "[({<"):
            for match in BRACKETED.finditer(text):
                start = match.start() - (text[match.start() - 1:match.start()] == " ")
                found.append((start, match.end(), "." if match[1].lower() in ("dot", ".") else "@"))
        if " at " in lower:
            found += [(*match.span(), "@") for match in AT.finditer(text)]
        if " dot " in lower:
            found += [(*match.span(), ".") for match in DOT.finditer(text)]
        result, at = [], 0
        for start, end, new in sorted(found):
            if start >= at:
                result.append((start, end, new))
                at = end
        return result

    def find_disguised(self, text: str) -> list[tuple[str, int, int]]:
        """Spans of the source whose rewritten form is personal data and holds a rewritten character."""
        edits = self.edits(text)
        if not edits:
            return []
        pieces, places, at, length = [], [], 0, 0
        for start, end, new in edits:
            length += start - at
            places.append(length)  # where the one new character stands in the rewritten text
            pieces += [text[at:start], new]
            length, at = length + 1, end
        spans = []
        for kind, first, last in find_plain("".join(pieces) + text[at:]):
            if bisect_left(places, first) < bisect_left(places, last):
                spans.append((kind, self.source(edits, places, first)[0], self.source(edits, places, last - 1)[1]))
        return spans

    @staticmethod
    def source(edits: list[tuple[int, int, str]], places: list[int], at: int) -> tuple[int, int]:
        """The span of the source that the character at a place of the rewritten text stands for."""
        edit = bisect_right(places, at) - 1
        if edit >= 0 and places[edit] == at:
            return edits[edit][:2]
        start = at if edit < 0 else edits[edit][1] + at - places[edit] - 1
        return start, start + 1


SCAN = {"n_email": "bigint", "n_ip": "bigint", "n_card": "bigint", "n_phone": "bigint",
        "base_sha256": "string", "spans": "string"}


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scanner():
    """A function from a text to the values of ``SCAN``; a null text is empty."""
    transducer = Transducer()

    def scan(text: str | None) -> tuple:
        base = find_plain(text or "")
        every = sorted({*base, *transducer.find_disguised(text or "")}, key=lambda span: (KINDS.index(span[0]), *span[1:]))
        counts = Counter(kind for kind, _, _ in base)
        return (*(counts[kind] for kind in KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(every))

    return scan


def scan_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts and digest of the plain forms, and the spans of all forms.

    Spans are in code points, end exclusive. Other columns are ignored.
    """
    return map_values(documents.select("doc_id", "text"), "text", scanner, SCAN)
