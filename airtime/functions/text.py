"""Text cleaning and tokenising as native regular-expression expressions.

Patterns use explicit Unicode classes so that letters in every language are
treated alike: a word character is ``[\\p{L}\\p{N}_]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's string.punctuation: the 32 ASCII punctuation characters.
ASCII_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
BRACKETED = r"\[[^\]\n]*\]"
WORD_WITH_DIGIT = r"[\p{L}\p{N}_]*\p{Nd}[\p{L}\p{N}_]*"
# Left and right single and double curly quotes, and the ellipsis character.
TYPOGRAPHIC = "[‘’“”…]"
LETTER_RUN = r"\p{L}+"

# Default stop words of the tokenizer.
STOP_WORDS = ["with", "from", "their", "which", "that", "this", "after", "when", "where",
              "episodes", "season", "seasons", "television", "series", "show", "shows"]


def clean_text(doc: Column, newline: str = "") -> Column:
    """Lower-case; drop [bracketed] text, ASCII punctuation, words containing a
    digit, curly quotes and ellipses; then replace newlines with ``newline``
    (by default they are deleted, gluing the words on either side)."""
    t = F.lower(doc)
    t = F.regexp_replace(t, BRACKETED, "")
    t = F.regexp_replace(t, ASCII_PUNCTUATION, "")
    t = F.regexp_replace(t, WORD_WITH_DIGIT, "")
    t = F.regexp_replace(t, TYPOGRAPHIC, "")
    return F.regexp_replace(t, "\n", newline)


def tokenize(clean: Column, stop_words=None, min_len: int = 4, max_len: int = 15) -> Column:
    """Runs of letters of ``min_len``..``max_len`` characters, less stop words, in order."""
    stops = F.array(*[F.lit(w) for w in (STOP_WORDS if stop_words is None else stop_words)])
    tokens = F.regexp_extract_all(F.lower(clean), F.lit(LETTER_RUN), 0)
    return F.filter(tokens, lambda w: (F.length(w) >= min_len) & (F.length(w) <= max_len)
                    & ~F.array_contains(stops, w))
