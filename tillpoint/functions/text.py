"""Text normalisation that behaves like Python's ``str.strip`` and ``str.title``.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only starts a word
after a space, so shop cities such as ``"\\tfÈS\\u00a0"`` or ``beni-mellal``
would not normalise.  Both helpers stay inside JVM expressions; the common
cases avoid Unicode case tables (a character-set trim, and plain upper/lower
for single ASCII words), and text that is normal already is only recognised.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip removes: ASCII controls \t \n \v \f \r, the
# separators U+001C-U+001F, space, U+0085, no-break space and the Unicode spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# A new word starts after every character that has no case (digits, '-', "'", ...).
_AFTER_UNCASED = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{Lt}])"

# ASCII text that stripping, or stripping and title-casing, leaves as it is: most of what a feed holds.
_STRIPPED = r"\A[!-~]++(?: [!-~]++)*+\z"
_TITLED = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"

# Lower-case Latin letters with accents, and the letters below them.
_ACCENTED = [c for c in map(chr, range(0xE0, 0x250)) if c.islower() and len(unicodedata.normalize("NFD", c)) > 1]
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text and nulls are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_STRIPPED), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``beni-mellal`` becomes ``Beni-Mellal`` and ``ßeta`` becomes ``Sseta``,
    as Python's ``str.title`` does.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, _AFTER_UNCASED)
    general = F.array_join(F.transform(pieces, F.initcap), "")
    # A single word of ASCII letters (the usual label) needs no split and no
    # Unicode case mapping.
    plain = F.translate(c, _ASCII_LETTERS, "") == ""
    word = F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))
    return F.when(plain, word).otherwise(general)


def strip_title(col: Column | str) -> Column:
    """Strip, then title-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TITLED), c).otherwise(title_case(F.btrim(c, F.lit(WHITE_SPACE))))


def letters_and_digits(col: Column | str) -> Column:
    """Lower-case letters without accents, and digits: ``Épicerie "Nour"`` becomes ``epicerienour``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.translate(F.lower(c), "".join(_ACCENTED), _PLAIN), r"[^\p{L}\p{N}]+", "")
