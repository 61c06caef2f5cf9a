"""Find secrets in text: known shapes, and literals assigned to sensitive names.

Known shapes are assignments to a few usual names, cloud access keys and long
hexadecimal runs. On top of them the text is lexed as source or configuration
code into name-literal pairs (``name = "literal"``, ``"name": "literal"``,
``name: literal``, ``name := literal``), also with a type between name and
literal (``name: type = "literal"``) or a quoted key as the name
(``settings["name"] = "literal"``), in parentheses, in triple quotes, as a default
in a call (``name = read("key", "literal")``) or as an XML setting
(``key="name" value="literal"``). Names and calls are code, not literals. A name assigned from another name
takes over its literals, so a constant that ends up in ``db_password`` is found
under its own neutral name. A literal is reported when its most sensitive
target name and its own look (length, mix of characters, no placeholder) agree.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import map_values

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
HINTS = ("passw", "secret", "token", "api")


def bracketed(opening: str, closing: str, depth: int = 4) -> str:
    """A pattern for brackets on one line that hold others up to a depth, but no quotes."""
    plain = rf"""[^\n="'`\{opening}\{closing}]++"""
    inner = plain
    for _ in range(depth):
        inner = rf"{plain}|\{opening}(?:{inner})*+\{closing}"
    return rf"\{opening}(?:{inner})*+\{closing}"


TYPE = rf"""[A-Za-z_][\w.]*+ (?: (?: {bracketed("[", "]")} | {bracketed("<", ">")} ) (?=[ \t]*+[=|?!]) | \[\] )?+ [?!]?+"""
PAIR = re.compile(r"""
    (?<![\w.$-]) -{0,2} ["']?+ (?P<name>[A-Za-z_$][\w.$-]*+) (?: ["'] (?: [ \t]*+ \] )?+ )?+ [ \t]*+
    (?: [?!]?+ : [ \t]*+ (?: &(?:'static[ ])?+ )?+ TYPE (?: [ \t]*+ \| [ \t]*+ TYPE )*+ [ \t]*+ =(?![=>]) | := | => | [:=](?!=) ) [ \t]*+
    (?:\([ \t]*+)?+ (?: (?P<quote>\"{3}|'{3}|["'`]) (?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\[^\n])*+) (?P=quote) | (?P<bare>[^\s"'`,;(){}\[\]<>]++) )
    """.replace("TYPE", TYPE), re.X | re.A)
MORE = re.compile(r"""[ \t]*+\+[ \t]*+(?:(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\[^\n])*+)(?P=quote)|(?P<bare>[A-Za-z_$][\w.$]*+))""", re.A)
ARGUMENT = re.compile(r"""[(,]\s*+(?:\w++[ \t]*+=[ \t]*+)?+(?:(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\[^\n])*+)(?P=quote)|[\w.$-]*+)\s*+""", re.A)
SETTING = re.compile(r"""(?<![\w-])(?:key|name)=(["'])(?P<name>[\w.:$-]++)\1\s++value=(?P<quote>["'])(?P<quoted>[^"'<>\n]*+)(?P=quote)""", re.A)
CODE = re.compile(r"[A-Za-z_$]++[0-9]{0,2}+(?:[.-]++[A-Za-z_$]++[0-9]{0,2}+)*+", re.A)
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?", re.A)
PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

#: Parts of names that hold secrets, and parts that say the value is something else.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.9, "signature": 0.5, "salt": 0.5}
KEY_OWNERS = {"api", "access", "private", "secret", "encryption", "signing", "account", "master", "client", "ssh"}
HARMLESS = {"count", "length", "len", "size", "limit", "url", "uri", "path", "file", "name", "type", "field", "label",
            "hint", "min", "max", "ttl", "expiry", "expires", "policy", "prompt", "param", "public"}
PLACEHOLDER = re.compile(r"(?i)(change|replace|your|example|dummy|sample|placeholder|redacted|null|none|true|false|todo|xxx|\*\*\*)")


def sensitivity(name: str) -> float:
    """How much a target name promises a secret, from 0 to 1."""
    parts = [part.lower() for part in PART.findall(name)]
    if HARMLESS.intersection(parts[-1:]):
        return 0.0
    owned = "key" in parts and KEY_OWNERS.intersection(parts)
    return max([1.0 if owned else 0.0, *(SENSITIVE.get(part, 0.0) for part in parts)])


def strength(literal: str) -> float:
    """How much a literal looks like a secret, from 0 to 1."""
    if len(literal) < 8 or PLACEHOLDER.search(literal) or any(c.isspace() for c in literal) or "://" in literal:
        return 0.0
    classes = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    varied = len(set(literal)) / min(len(literal), 16)
    return min(1.0, 0.35 * classes + 0.02 * len(literal)) * min(1.0, varied + 0.4)


def is_code(text: str, start: int, end: int) -> bool:
    """Whether an unquoted value is a call, or a name made of words, rather than a literal."""
    return text[end:end + 1] in ("(", "[") or bool(CODE.fullmatch(text, start, end))


def call_defaults(text: str, at: int) -> list[tuple[int, int]]:
    """Spans of the quoted arguments after the first one of the call whose parenthesis opens at a position."""
    spans, argument = [], ARGUMENT.match(text, at)
    while argument:
        if argument["quoted"] is not None and argument.start() > at:
            spans.append(argument.span("quoted"))
        argument = ARGUMENT.match(text, argument.end()) if text[argument.end():argument.end() + 1] == "," else None
    return spans


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    held: dict[str, list[tuple[int, int]]] = {}
    sources: dict[str, set[str]] = {}
    for match in SETTING.finditer(text) if "value=" in text else ():
        held.setdefault(match["name"], []).append(match.span("quoted"))
    for match in PAIR.finditer(text):
        name = match["name"]
        while match:
            if match["quoted"] is not None:
                held.setdefault(name, []).append(match.span("quoted"))
            else:
                refers = REFERENCE.fullmatch(match["bare"])
                if refers:
                    sources.setdefault(name, set()).add(refers[1])
                spans = held.setdefault(name, [])
                if text[match.end():match.end() + 1] == "(":
                    spans += call_defaults(text, match.end())
                elif not is_code(text, *match.span("bare")):
                    spans.append(match.span("bare"))
            match = MORE.match(text, match.end())
    # names hand their worth to the names they were assigned from, the most sensitive first, so each is visited once
    found, reached = set(), set()
    for name in sorted(held, key=sensitivity, reverse=True):
        worth, todo = sensitivity(name), [name]
        while worth and todo:
            source = todo.pop()
            if source not in held or source in reached:
                continue
            reached.add(source)
            todo += sources.get(source, ())
            found.update((start, end) for start, end in held[source]
                         if text[start:end] not in held and worth * strength(text[start:end]) >= 0.5)
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by kind; none in a null text.

    Spans of different kinds may overlap; an assigned literal is only added
    where no span of a known shape covers it.
    """
    text = text or ""
    spans = [("hex", *match.span()) for match in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *match.span()) for match in ACCESS.finditer(text) if match.end() - match.start() >= 18]
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        spans += [("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= 12]
    if "=" in text or ":" in text:
        known, at, covered = sorted(span[1:] for span in spans), 0, 0
        for start, end in assigned_literals(text):
            while at < len(known) and known[at][0] <= start:
                covered = max(covered, known[at][1])
                at += 1
            if end > covered:
                spans.append(("literal", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


SCAN = {"n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string"}


def scan(text: str | None) -> tuple:
    """The values of ``SCAN``: counts and digest of the known shapes, and all spans."""
    spans = find_secrets(text)
    base = [span for span in spans if span[0] != "literal"]
    counts = Counter(kind for kind, _, _ in base)
    return (*(counts[kind] for kind in KINDS[:3]), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans))


def scan_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and the columns of ``SCAN``; other columns are ignored.

    Repeated rows are each scanned; an empty table gives an empty result.
    """
    return map_values(documents.select("doc_id", "text"), "text", lambda: scan, SCAN)


def redacted(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret replaced and its name kept; overlapping spans become one mask.

    Of the known shapes, assignments of calls and of names made of several words are code and stay.
    """
    spans = find_secrets(text)
    if not spans:
        return text
    pieces, at = [], 0
    for kind, start, end in spans:
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
            several = any(mark in text[start:end] for mark in "._") or text[end:end + 1] in ("(", "[")
            if text[start - 1] not in "\"'" and several and is_code(text, start, end):
                continue
        if start >= at:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def redact(documents: DataFrame) -> DataFrame:
    """The documents with secrets masked in text, and n_chars, if there, kept in step.

    Null texts stay null, repeated rows are masked alike, an empty table stays empty.
    """
    columns = documents.columns
    clean = map_values(documents, "text", lambda: lambda text: (redacted(text),), {"text": "string"})
    if "n_chars" in columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(
            documents.schema["n_chars"].dataType)))
    return clean.select(*(F.col(f"`{name}`") for name in columns))
