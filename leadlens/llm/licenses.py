"""Licence marks in texts: notice phrases and SPDX identifier lines.

One Aho-Corasick automaton finds all phrases of a text in a single pass over its
words, another the identifier tags in the raw text. The expression after a tag
("MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)") is parsed by the
shunting-yard method and evaluated to the licences it names and how freely it
lets others use the text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.batches import load_documents, raw_bytes, slices

#: Phrases whose places are counted, as words in lower case, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases of licence notices.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "this is free and unencumbered software": "unlicense",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc": "cc-by-nc",
    "all rights reserved": "reserved",
}

#: How freely each licence lets others use the text, from 0 to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "unlicense": 1.0, "cc0": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
#: An exception ("WITH ...") loosens a licence at least to this.
EXCEPTION_FREEDOM = 0.6

IDENTIFIER_TAGS = ("spdx-license-identifier:", "license-expression:")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
SYMBOL = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
#: Upper case to lower case; all ASCII but letters and digits to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

MARKS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
         "base_labels string, labels string, score double")


def family(identifier: str) -> str:
    """The label of an SPDX identifier: its longest known family name, else the identifier."""
    known = [f for f in FREEDOM if identifier == f or identifier.startswith((f + "-", f + "+"))]
    return max(known, key=len, default=identifier)


def postfix(expression: str) -> list[str]:
    """The expression in lower case as operands followed by their operators.

    Reading stops where no expression can go on, so prose after it is left
    out; missing brackets are taken as closed at the end."""
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in SYMBOL.findall(expression):
        if token == "(" and operand_next:
            held.append(token)
        elif token == ")" and not operand_next and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        elif token in PRECEDENCE and not operand_next:
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[token]:
                out.append(held.pop())
            held.append(token)
            operand_next = True
        elif token not in PRECEDENCE and token not in "()" and operand_next:
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next:  # an operator without its second operand
        while held and held[-1] == "(":
            held.pop()
        held = held[:-1]
    return out + [t for t in reversed(held) if t != "("]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of a licence expression; None if there is none.
    With "or" the freer side counts, with "and" the stricter one."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            label = family(token)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":  # the right side names an exception, not a licence
            stack.append((left, max(a, EXCEPTION_FREEDOM)))
        else:
            stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
    return stack[-1] if stack else None


@functools.cache
def automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """Finders of the phrases (between spaces) and of the identifier tags."""
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | BASE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (phrase, label))
    for tag in IDENTIFIER_TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def license_marks(text: bytes) -> tuple:
    """The columns of ``MARKS`` after ``doc_id`` for one UTF-8 text."""
    phrases, tags = automata()
    words = text.translate(WORD_BYTES).split()
    spaced = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, freedom = [], set(), set(), []
    for end, (phrase, label) in phrases.iter(spaced):
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in BASE_PHRASES:
            base.add(label)
            starts.append(end - len(phrase) - 1)
    lower = text.translate(LOWER_BYTES).decode("latin-1")
    for end, _ in tags.iter(lower):
        line_end = lower.find("\n", end)
        if found := evaluate(lower[end + 1:line_end if line_end >= 0 else None]):
            labels |= found[0]
            freedom.append(found[1])
    first, last = (spaced.count(" ", 0, f(starts)) if starts else None for f in (min, max))
    return (len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            min(freedom, default=0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence marks of every document, one row each.

    ``n_base`` places of the base phrases with the ``first_word`` and ``last_word``
    where one starts (null without any), their ``base_labels``, all ``labels``, and
    ``score``: how freely the strictest mark lets others use the text (0 without marks).
    Words are runs of ASCII letters, digits and all non-ASCII characters, in lower
    case. A null text is an empty one; repeated and null doc_ids keep their rows;
    further columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = raw_bytes(part.column("text").fill_null(""))
            rows = [license_marks(data[a:b].tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()),
                 *(pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, MARKS)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence marks of all documents under ``base``."""
    return scan_licenses(load_documents(spark, base))
