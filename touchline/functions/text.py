"""Text expressions: accent folding, the player/team name key and title case.

Everything here returns a ``Column`` built from Spark's own string functions,
so it stays inside whole-stage code generation and never starts a Python
worker.  Names are the only link between the source files, and they are
spelt differently from file to file (accents dropped, case changed, padding
added); the name key erases exactly those differences and nothing else.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges that hold accented Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B with the phonetic letters, Latin Extended Additional,
# -C and -D.
_LATIN_RANGES = ((0x00C0, 0x02B0), (0x1E00, 0x1F00), (0x2C60, 0x2C80), (0xA720, 0xA800))

# Unicode names an accented letter after its base letter and its marks.
_MARKED_LETTER = re.compile(r"(LATIN (?:SMALL|CAPITAL) LETTER .+?) WITH (?!SMALL LETTER)")

LATIN_LETTERS = {
    unicodedata.name(chr(cp), ""): chr(cp) for lo, hi in ((0x0041, 0x007B), *_LATIN_RANGES) for cp in range(lo, hi)
}


def _accent_table() -> tuple[str, str]:
    """Build the one-to-one accent map from the letters' Unicode names.

    A letter "with" any mark maps to the letter named before it, whether the
    mark can be separated (as in e acute) or belongs to the letter (as in the
    stroked o); so the ae with acute maps to the plain ae.  The dotless i is
    named otherwise and added by hand.
    """
    src, dst = ["ı"], ["i"]
    for lo, hi in _LATIN_RANGES:
        for ch in map(chr, range(lo, hi)):
            marked = _MARKED_LETTER.match(unicodedata.name(ch, ""))
            base = marked and LATIN_LETTERS.get(marked[1].replace("LETTER SMALL", "LETTER"))
            if base:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Combining diacritical marks (U+0300 to U+036F), left by decomposed input.
COMBINING_MARKS = "".join(chr(cp) for cp in range(0x0300, 0x0370))


def fold_accents(col: Column | str) -> Column:
    """Replace every accented Latin letter by its base letter.

    One ``translate`` pass: precomposed letters map to their base letter and
    combining marks, which have no counterpart in the replacement string,
    are deleted.  Case and spacing are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, ACCENTED + COMBINING_MARKS, UNACCENTED)


def name_key(col: Column | str, blank_as_null: bool = False) -> Column:
    """The name key: NULL as '', accents removed, outer spaces trimmed, upper case.

    The key is never NULL unless ``blank_as_null`` is set, in which case an
    empty key becomes NULL (use this before ``coalesce`` over two keys, or the
    empty key of a missing name wins).  Inner spacing is kept and only the
    space character is trimmed, so different base letters never merge.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.upper(F.trim(fold_accents(F.coalesce(c, F.lit("")))))
    return F.nullif(key, F.lit("")) if blank_as_null else key


def has_non_ascii(col: Column | str) -> Column:
    """True when the text holds any character outside ASCII."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"[^\x00-\x7F]")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts at the beginning of the text or after any character that is
    not a letter or digit, so ``free-kick`` becomes ``Free-Kick`` (Spark's
    ``initcap`` only starts words after a space).  NULL stays NULL.  The text
    is split after each separator, each piece gets an upper-case first
    character, and the pieces are joined again.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}\p{N}])")
    capped = F.transform(
        pieces, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))
    )
    return F.when(c.isNotNull(), F.array_join(capped, ""))
