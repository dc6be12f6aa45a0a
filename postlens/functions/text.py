"""Column expressions over post text and profile addresses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.json import text_at

# The 32 ASCII punctuation characters, deleted from profile addresses before
# they are used as geocoding keys.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Latin letters with no canonical decomposition that still fold to ASCII,
# written as letter -> replacement.
SPECIAL_LATIN_FOLDS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l"}

# Text is split into words on runs of characters that are neither letters nor
# digits (Unicode classes).
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"

# Blank: empty or made of Unicode white space only.
BLANK_PATTERN = r"(?U)^\s*$"


def _decomposable_latin_folds() -> tuple[str, str]:
    """Lower-case accented Latin letters and their ASCII base letters.

    Built by rule rather than listed: every lower-case letter in the Latin
    blocks whose canonical decomposition is an ASCII letter followed only by
    combining marks (á -> a + U+0301) folds to that ASCII letter.
    """
    accented, plain = [], []
    blocks = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for start, stop in blocks:
        for cp in range(start, stop):
            ch = chr(cp)
            if not ch.islower():
                continue
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = decomposed[0], decomposed[1:]
            if (
                marks
                and base.isascii()
                and base.isalpha()
                and all(unicodedata.combining(m) for m in marks)
            ):
                accented.append(ch)
                plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED_LATIN, ACCENTED_LATIN_BASE = _decomposable_latin_folds()


def resolve_text(parsed: Column) -> Column:
    """Own extended text, else the retweeted post's extended text, else own text.

    `parsed` is the struct produced by parsing the payload.  A part that is null
    or of another JSON type is treated like an absent one.
    """
    return F.coalesce(
        text_at(parsed["extended_tweet"], "$.full_text"),
        text_at(parsed["retweeted_status"], "$.extended_tweet.full_text"),
        text_at(parsed["text"]),
    )


def tokens(text: Column) -> Column:
    """Lower-cased words of a text: split on non letter/digit runs, no empties."""
    return F.array_remove(F.split(F.lower(text), TOKEN_SEPARATOR), F.lit(""))


def normalize_address(location: Column) -> Column:
    """Geocoding key of a profile location.

    Lower-case, delete ASCII punctuation, then fold accented Latin letters to
    their base letter (and ß, æ, œ, ø, ł to ss, ae, oe, o, l).  Other
    characters, white space included, are kept as they are.
    """
    # translate() maps the accented letters one to one and drops the
    # punctuation, which sits past the end of the replacement string.
    one_to_one = F.translate(
        F.lower(location),
        ACCENTED_LATIN + "øł" + ASCII_PUNCTUATION,
        ACCENTED_LATIN_BASE + "ol",
    )
    folded = one_to_one
    for letter, replacement in SPECIAL_LATIN_FOLDS.items():
        if len(replacement) > 1:
            folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    return folded


def is_blank(key: Column) -> Column:
    """True when a key is empty or white space only."""
    return key.rlike(BLANK_PATTERN)
