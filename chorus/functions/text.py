"""Text rules shared by every job, written as JVM-side column expressions.

The spot key decides which raw spot spellings name the same place: every
Unicode white-space character is removed, then the text is case-folded with
full Unicode case folding (so 'Site A', 'SITEA' and ' site a ' agree).
"""

from __future__ import annotations

import re
import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: tab, line feed,
# vertical tab, form feed, carriage return, the separators U+001C..U+001F, space,
# next line, no-break space, ogham space, U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS) + "]"


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Characters left unchanged by lower-casing that full case folding still changes.

    Derived from Python's own Unicode data (``str.casefold``) rather than typed
    in. Folding equals lower-casing followed by this map, because folding a
    lower-cased character gives the fold of the original. Single-character
    results go to a ``translate`` map, longer ones (such as 'ß' -> 'ss') to
    explicit replacements.
    """
    src, dst, multi = [], [], []
    for code in range(sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        if ch.lower() != ch:
            continue
        folded = ch.casefold()
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip()``)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def casefold(col: Column, ascii_test: Column | None = None) -> Column:
    """Full Unicode case folding; ASCII text takes the plain ``lower`` path.

    ``ascii_test`` may name a cheaper column to test for ASCII (any text whose
    ASCII-ness implies that of ``col``).

    Non-ASCII text is lower-cased, single-character folds are applied with one
    ``translate``, and the rare characters folding to several characters are
    looked up character by character in one constant map.
    """
    src, dst, multi = _fold_table()
    multi_class = "[" + "".join(f"\\x{{{ord(a):x}}}" for a, _ in multi) + "]"
    lowered = F.translate(F.lower(col), src, dst)
    folds = F.create_map(*[F.lit(x) for pair in multi for x in pair])
    expanded = F.array_join(F.transform(F.split(lowered, ""), lambda c: F.coalesce(folds[c], c)), "")
    slow = F.when(lowered.rlike(multi_class), expanded).otherwise(lowered)
    test = col if ascii_test is None else ascii_test
    return F.when(is_ascii(test), F.lower(col)).otherwise(slow)


def is_ascii(col: Column) -> Column:
    """True when every character is ASCII (UTF-8 length equals character length)."""
    return F.octet_length(col) == F.length(col)


def remove_ws(col: Column) -> Column:
    """Delete every Unicode white-space character (a per-character lookup, no regex)."""
    return F.translate(col, WHITESPACE_CHARS, "")


def spot_key(col: Column) -> Column:
    """Fold a raw spot spelling to the key deciding which spellings are one place."""
    # Removing white space cannot make non-ASCII text ASCII except for non-ASCII spaces,
    # which then take the (correct, slower) general path: test the raw text.
    return casefold(remove_ws(col), ascii_test=col)


def spot_key_usable(key: Column) -> Column:
    """A spot key that can be attributed: non-empty, not the text 'nan' or 'none'."""
    # One test of one value: as a filter, each mention of the key would fold the text again.
    return ~F.coalesce(key, F.lit("")).isin("", "nan", "none")


def basename(col: Column) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(col, "/", -1)


def clean_name(col: Column) -> Column:
    """File name recordings are keyed by: basename of the stripped text, null if empty."""
    name = basename(strip_ws(col))
    return F.when(name != "", name)


def blank_to_null(col: Column) -> Column:
    """Stripped text, null when nothing is left."""
    s = strip_ws(col)
    return F.when(s != "", s)


# Project folder names the catalogue accepts: ASCII letters, digits, '_', '.', '-',
# not starting with '.' or '-', 1 to 64 characters, and never containing '..'.
SAFE_PROJECT_PATTERN = r"^[A-Za-z0-9_][A-Za-z0-9_.-]{0,63}\z"


def safe_project(col: Column) -> Column:
    """True when a project folder name passes the safe-name rule (null-safe: false)."""
    return F.coalesce(col.rlike(SAFE_PROJECT_PATTERN) & ~col.contains(".."), F.lit(False))


def is_safe_project_name(name: str) -> bool:
    """The safe-name rule for a single name given as an argument."""
    return bool(re.fullmatch(r"[A-Za-z0-9_][A-Za-z0-9_.\-]{0,63}", name)) and ".." not in name
