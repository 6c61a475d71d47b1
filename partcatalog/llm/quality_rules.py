"""Line-first quality rules for web text.

Every line is judged on its own (punctuation, shouting, symbols, navigation,
boilerplate, repetition); failing lines are taken out, and a document that
loses too much of its text that way is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.texts import SPACE, map_texts, shingles, words

SYMBOLS = b"#*$%&|<>"
# Phrases (lower case) that mark notices rather than prose.
NOTICES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of service",
    "terms of use",
    "privacy policy",
    "cookie policy",
    "cookie settings",
    "accept cookies",
    "accept all cookies",
    "subscribe to our",
    "enable javascript",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
SEPARATORS = (" | ", " » ", " › ", " · ", " • ", " > ")
SENTENCE_END = re.compile(r"[.!?…。][\"'”»)]*(?:\s|$)")
# A line fails when more than this share of its words is marked or repeated.
MARKED_SHARE = 0.3
REPEATED_SHARE = 0.5
# Lines of fewer words are only judged by navigation, boilerplate and symbols.
SHORT_LINE = 6
# A line of this many words must end a sentence somewhere; notices in it are
# taken out by the sentence.
LONG_LINE = 24
# A document is rejected when its lines lose more than this share of its words.
LOST_SHARE = 0.5


def split_words(line: str) -> list[bytes]:
    """Words of a line, split at ASCII white space as ``base_statistics`` does."""
    return line.encode().split()


def without_notices(line: str, notices: Sequence[str] = NOTICES) -> str:
    """``line`` without the sentences that hold a notice phrase."""
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    sentences = [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)], strict=True)]
    kept = [s for s in sentences if not any(phrase in s.lower() for phrase in notices)]
    return line if len(kept) == len(sentences) else "".join(kept).rstrip()


def line_fault(line: str, notices: Sequence[str] = NOTICES) -> str | None:
    """The rule that ``line`` fails, or None: ``boilerplate``, ``navigation``,
    ``symbols``, ``shouting``, ``repetition`` or ``punctuation``.  A long line
    is boilerplate only if sentences with notices make up most of it."""
    parts = split_words(line)
    n = len(parts)
    if notices and any(phrase in line.lower() for phrase in notices):
        if n < LONG_LINE or 2 * len(split_words(without_notices(line, notices))) < n:
            return "boilerplate"
    if sum(map(line.count, SEPARATORS)) > MARKED_SHARE * n:
        return "navigation"
    if sum(map(line.count, "#*$%&|<>")) > max(1, MARKED_SHARE * n):
        return "symbols"
    if n < SHORT_LINE:
        return None
    if line.isupper():
        return "shouting"
    if sum(map(bytes.__eq__, parts[1:], parts)) > REPEATED_SHARE * n:
        return "repetition"
    if n >= LONG_LINE and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    """The text without failing lines and without the notices in long lines, its
    words before and its words after."""
    kept, before, after = [], 0, 0
    lowered = text.lower()
    notices = [phrase for phrase in NOTICES if phrase in lowered]
    for line in text.split("\n"):
        n = len(split_words(line))
        before += n
        if not n or line_fault(line, notices) is None:
            if notices:
                line = without_notices(line, notices)
                n = len(split_words(line))
            kept.append(line)
            after += n
    return "\n".join(kept), before, after


def base_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in
    three-word windows that occur at least twice."""
    hashes, _, _ = words(text)
    data = np.frombuffer(text, np.uint8)
    chars = 0
    for i in range(0, len(data), 1 << 22):
        part = data[i : i + (1 << 22)]
        chars += int(np.count_nonzero(((part & 0xC0) != 0x80) & ~SPACE[part]))
    symbols = sum(text.count(s) for s in map(bytes, zip(SYMBOLS)))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    windows = shingles(hashes, 3)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.zeros(len(hashes), bool)
        twice = np.concatenate((order[1:][same], order[:-1][same]))
        for k in range(3):
            again[twice + k] = True
        repeated = int(np.count_nonzero(again))
    return len(hashes), chars, symbols, len(lines) - len(set(lines)), repeated


COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "lost_words": "long",
    "clean_text": "string",
}


def quality_report(docs: DataFrame, min_words: int = 50, carry: bool = False) -> DataFrame:
    """Statistics, cleaned text and verdict of every document.

    ``base_failed``: fewer than ``min_words`` words, or over half of the words
    lie in three-word windows that occur twice or more.  ``kept``: not
    ``base_failed``, and the line rules remove at most ``LOST_SHARE`` of the
    words.  A null text counts as empty, which fails.  Copies are judged alike.  With
    ``carry``, the column ``document`` holds the whole input row.
    """

    def measure() -> Callable[[bytes], tuple]:
        def of_text(text: bytes) -> tuple:
            cleaned, before, after = clean_lines(text.decode())
            return (*base_statistics(text), before - after, cleaned)

        return of_text

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        map_texts(docs, measure, COLUMNS, carry)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("lost_words") <= LOST_SHARE * F.col("n_words")))
    )
