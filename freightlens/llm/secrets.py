"""Find secrets in texts: by their form, and by the names they are assigned to.

Three forms are matched as they stand: values after a password-like word
(``assign``), access key ids (``access``) and long runs of hexadecimal digits
(``hex``). Beside these, source code and configuration lines are read as
assignments of literals to names, in the syntax common to most languages
(``name = "x"``, ``name: x``, ``"name": "x"``, ``name => x``). A name assigned
another name stands for that name's literal, so in ``k = "x7..."; password =
k`` the literal of ``k`` is found. Assignments inside a value are read too, as in connection strings,
URL parameters and nested settings; their values end at ``;`` and ``&``. A literal's score adds up how sensitive
its target's name is and how much the literal looks drawn at random; from
``THRESHOLD`` on it is a ``literal`` span.

Spans count code points, the end is exclusive. Null and empty texts have none.
Texts of any length are read whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightlens.llm.columns import annotate, struct
from freightlens.llm.words import utf8

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x67)]] = True
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: What the last words of a target's name say about its value.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "apikey": 3, "privatekey": 3,
             "accesskey": 3, "secretkey": 3, "credential": 3, "credentials": 3, "auth": 1, "key": 1, "signature": 1, "salt": 1}
THRESHOLD = 4.0
_VALUE = re.compile(r"""[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;(){}\[\]<>]+))""")
_INNER_VALUE = re.compile(r"""[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"';&]+))""")
_NAME = re.compile(r"[A-Za-z_][\w.-]*\Z", re.A)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_OPERATOR = re.compile("[:=]")
_NAME_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-")


def sensitivity(name: str) -> int:
    """How strongly a name, in any of the usual spellings, promises a secret."""
    words = [w.lower() for w in _WORD.findall(name)]
    return max((SENSITIVE.get("".join(words[i:]), 0) for i in range(len(words))), default=0)


def randomness(letters: Counter) -> float:
    """0 for short, spaced or repetitive literals, up to 3 for long ones of many different characters; a literal is given by its characters' counts."""
    size = letters.total()
    if size < 8 or any(c.isspace() for c in letters):
        return 0.0
    bits = -sum(n / size * math.log2(n / size) for n in letters.values())
    kinds = sum(any(test(c) for c in letters) for test in (str.islower, str.isupper, str.isdigit))
    return min(1.0, bits / 4) + (kinds > 1) + min(1.0, size / 20)


def assignments(text: str):
    """``(name, start, end, quoted, inner)`` for each assignment, in order; start and end are the value's, inner ones lie in another's value."""
    begun = outer = run = 0  # where the last value begins, the outermost one ends, and the last unquoted inner one ends
    for operator in _OPERATOR.finditer(text):
        if operator.start() < begun:
            continue
        end = operator.start()
        while end and text[end - 1] in " \t":
            end -= 1
        if end and text[end - 1] in "\"']":
            end -= 1
            if end and text[end - 1] in "\"'":
                end -= 1
        start = end
        while start and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        name = _NAME.search(text[start:end])
        if not name:
            continue
        after = operator.end() + (text[operator.end():operator.end() + 1] in ("=", ">"))
        inner = operator.start() < outer
        if inner and after < run:  # ends where the value around it does, which is not searched for again
            yield name[0], after, run, False, True
            begun = after
            continue
        value = _INNER_VALUE.match(text, after, outer) if inner else _VALUE.match(text, after)
        if value:
            group = value.lastindex
            begun = value.start(group)
            yield name[0], begun, value.end(group), group < 3, inner
            if not inner:
                outer = value.end(group)
            elif group == 3:
                run = value.end()


def literal_spans(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    literal: dict[str, tuple[int, int]] = {}
    found, longest = set(), 0
    letters, counted = Counter(), (0, 0)
    for name, start, end, quoted, inner in assignments(text):
        held = start, end
        if not quoted and end - start <= longest:
            held = literal.get(text[start:end], held)
        if not inner or name not in literal:  # a field of a text does not replace a constant
            literal[name] = held
            longest = max(longest, len(name))
        risk = sensitivity(name)
        if risk and held not in found:
            if held[1] == counted[1] and held[0] >= counted[0]:  # the rest of the last literal
                letters -= Counter(text[counted[0]:held[0]])
            else:
                letters = Counter(text[slice(*held)])
            counted = held
            if risk + randomness(letters) >= THRESHOLD:
                found.add(held)
    return sorted(found)


def scan(text: str, hexadecimal: bool = True) -> list[tuple[int, int, str]]:
    """All spans ``(start, end, kind)`` by start, then in the order of ``KINDS``."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if hexadecimal:
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(*s, "literal") for s in literal_spans(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def long_hex(texts: pa.Array) -> np.ndarray:
    """Marks the texts that can hold 16 hexadecimal digits in a row."""
    data, offsets = utf8(texts)
    run = _HEX_BYTES[data]
    for width in (1, 2, 4, 8):
        run = run[:-width] & run[width:]
    out = np.zeros(len(texts), bool)
    out[np.searchsorted(offsets, np.flatnonzero(run), "right") - 1] = True
    return out


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``into``.

    ``spans`` lists what was found as ``start``, ``end``, ``kind``, by start; ``redacted``
    is the text with every span replaced, null where nothing was found.
    """
    def judge():
        def say(texts: pa.Array) -> pa.StructArray:
            found = [scan(t, h) if t else [] for t, h in zip(texts.to_pylist(), long_hex(texts).tolist())]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            clean = [redact(t, [s[:2] for s in f]) if f else None for t, f in zip(texts.to_pylist(), found)]
            return struct(spans=pa.array([[dict(zip(("start", "end", "kind"), s)) for s in f] for f in found], kind),
                          redacted=pa.array(clean, pa.string()))

        return say

    return annotate(docs, judge, "spans array<struct<start: int, end: int, kind: string>>, redacted string", text, into)


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[secret]") -> str:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    out, done = [], 0
    for start, end in sorted(spans):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])
