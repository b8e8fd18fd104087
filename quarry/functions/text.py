"""Text column expressions: accent folding, description cleaning, n-grams.

All cleaning is done with Spark SQL string and array functions, so it runs
inside generated code on the executors.  The accent-folding table is derived
from Unicode decompositions rather than typed out.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import col_of


def _fold_table() -> tuple[str, str]:
    """Letters of Latin-1 and Latin Extended-A whose canonical decomposition
    starts with an ASCII letter, paired with that letter."""
    src, dst = [], []
    for cp in range(0x00C0, 0x0180):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()

# Portuguese function words removed from customs descriptions.
PORTUGUESE_STOP_WORDS = ["de", "da", "do", "das", "dos", "com", "para", "em", "sem", "e", "a", "o", "as", "os",
                         "um", "uma", "no", "na", "nos", "nas", "por", "que"]
APOSTROPHES = "'’"


def fold_accents(c: str | Column) -> Column:
    """Accented Latin letters to their base letter (ç to c, ã to a)."""
    return F.translate(col_of(c), FOLD_FROM, FOLD_TO)


def description_words(text: str | Column, stop_words: Sequence[str] = PORTUGUESE_STOP_WORDS,
                      min_length: int = 2) -> Column:
    """Lower-case, fold accents, drop apostrophes, other non-alphanumerics to space,
    drop digits, split, and drop short words and stop words."""
    t = fold_accents(F.lower(col_of(text)))
    t = F.translate(t, APOSTROPHES, "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    t = F.regexp_replace(t, r"\p{N}+", "")
    words = F.filter(F.split(F.trim(t), r"\s+"), lambda w: (F.length(w) >= min_length))
    if stop_words:
        stops = F.array(*[F.lit(s) for s in stop_words])
        words = F.filter(words, lambda w: ~F.array_contains(stops, w))
    return words


def word_tokens(text: str | Column) -> Column:
    """Runs of two or more word characters."""
    return F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(r"(\w\w+)"), 1)


def adjacent_pairs(tokens: str | Column, sep: str = " ") -> Column:
    """Adjacent token pairs joined by ``sep``; empty for fewer than two tokens."""
    t = col_of(tokens)
    idx = F.array_repeat(F.lit(0), F.greatest(F.size(t) - 1, F.lit(0)))
    return F.transform(idx, lambda _x, i: F.concat(t[i], F.lit(sep), t[i + 1]))


def unigrams_and_bigrams(tokens: str | Column) -> Column:
    return F.concat(col_of(tokens), adjacent_pairs(tokens))
