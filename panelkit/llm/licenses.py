"""License notices in texts, exact or with a few edits.

A notice with at most ``k`` edits, cut into ``k + 1`` pieces, keeps one piece
unchanged. Exact search for the pieces finds every candidate place; the
``regex`` library's bounded-error matching then verifies the whole notice there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame

from panelkit.llm.texts import text_function, with_fields

# Words are ASCII digits and letters and everything beyond ASCII.
SEPARATORS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A short notice as normalised words, its license and the character edits it may carry."""

    words: str
    label: str
    edits: int


PHRASES = (
    Notice("under the mit license", "mit", 0),
    Notice("apache license version 2", "apache-2", 0),
    Notice("cc by nc", "cc-by-nc", 0),
)
NOTICES = (
    Notice("licensed under the mit license", "mit", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("licensed under the apache license version 2 0", "apache-2", 4),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", 1),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 4),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", 1),
    Notice("creative commons attribution sharealike", "cc-by-sa", 4),
    Notice("gnu general public license version 2", "gpl-2", 3),
    Notice("gnu general public license version 3", "gpl-3", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("mozilla public license version 2 0", "mpl-2", 3),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 6),
)
SCHEMA = ("n_words bigint, "
          "spans array<struct<label:string,first_word:bigint,last_word:bigint,edits:int,exact:boolean,likeness:double>>")


def pieces(words: str, edits: int) -> list[tuple[int, bytes]]:
    """``edits + 1`` pieces of near-equal length that cover the notice, with their offsets."""
    cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, words[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


def places(text: bytes, piece: bytes) -> Iterator[int]:
    """Every offset at which ``piece`` stands in ``text``, overlapping ones included."""
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def digits(words: bytes) -> list[bytes]:
    """The version numbers among words; an edit there would name another license."""
    return [w for w in words.split() if w.isdigit()]


def scanner(phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES):
    """Function from a text as UTF-8 bytes to its word count and license spans (see ``scan_licenses``)."""
    exact = [(n, f" {n.words} ".encode()) for n in phrases]
    fuzzy = [(n, pieces(n.words, n.edits),
              regex.compile(rb"(?<= )(?:%b){e<=%d}(?= )" % (n.words.encode(), n.edits), regex.BESTMATCH))
             for n in notices]

    def scan(text: bytes | None) -> tuple[int, list[tuple]]:
        words = (text or b"").lower().translate(SEPARATORS).split()
        line = b" %b " % b" ".join(words)
        found = []
        for notice, phrase in exact:
            first, counted = -1, 0
            for at in places(line, phrase):
                first, counted = first + line.count(b" ", counted, at + 1), at + 1
                found.append((notice.label, first, first + notice.words.count(" "), 0, True, 1.0))
        for notice, parts, pattern in fuzzy:
            reach, seen, first, counted = len(notice.words) + notice.edits, 0, -1, 0
            starts = sorted({max(0, at - offset - notice.edits) for offset, part in parts for at in places(line, part)})
            for start in starts:
                end = start + reach + notice.edits + 2
                if end <= seen + len(notice.words):
                    continue
                m = pattern.search(line, max(start, seen), end)
                if m and digits(m[0]) == digits(notice.words.encode()):
                    first, counted = first + line.count(b" ", counted, m.start()), m.start()
                    edits = sum(m.fuzzy_counts)
                    found.append((notice.label, first, first + m[0].strip().count(b" "), edits, False,
                                  1.0 - edits / len(notice.words)))
                    seen = m.end()
        return len(words), sorted(found, key=lambda s: (s[1], s[2], s[0]))

    return scan


def license_spans(text: Column | str, phrases: Sequence[Notice] = PHRASES,
                  notices: Sequence[Notice] = NOTICES) -> Column:
    """Struct column ``n_words, spans`` of a text column."""
    return text_function(lambda: scanner(phrases, notices), SCHEMA, as_bytes=True)(text)


def scan_licenses(docs: DataFrame, phrases: Sequence[Notice] = PHRASES,
                  notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``doc_id, n_words, spans`` of every row of ``docs`` (``doc_id``, ``text``).

    A span has the license ``label``, its first and last word (counted from
    0), its ``edits`` in characters, whether it is an ``exact`` phrase, and its
    ``likeness`` to the notice. Null and empty texts have no words and no spans.
    """
    return with_fields(docs, ["doc_id"], license_spans("text", phrases, notices), SCHEMA)
