"""Case-insensitive text comparison with JVM ``equalsIgnoreCase`` semantics.

Two names match when they have the same length and every pair of characters is
equal, equal after one-to-one upper-casing, or equal after upper- then
lower-casing.  That relation is equality of a per-character key,
``lower(upper(c))``, so matching reduces to comparing folded strings.

ASCII text is folded by Spark's ``lower``.  Other text is translated character by
character, because ``lower`` looks at whole words and changes some characters differently
(final sigma, dotless i, long s, ...).  Characters above U+FFFF are two UTF-16 units without
a case of their own, so they keep their form.  Both are plain built-in functions, so folding
runs inside whole-stage codegen, which a function over the parts of an array would leave.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_upper(ch: str) -> str:
    up = ch.upper()
    return up if len(up) == 1 else ch


def simple_lower(ch: str) -> str:
    low = ch.lower()
    if len(low) == 1:
        return low
    # Only U+0130 has a multi-character full lower case; its simple one is 'i'.
    return low[0]


@functools.lru_cache(maxsize=1)
def fold_pairs() -> tuple[str, str]:
    """The characters up to U+FFFF that folding changes, and their keys, as arguments of ``translate``."""
    changed = {}
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        key = simple_lower(simple_upper(ch))
        if key != ch:
            changed[ch] = key
    return "".join(changed), "".join(changed.values())


def fold_text(value: str) -> str:
    """Fold a Python string the same way :func:`fold_case` folds a column."""
    return "".join(ch if ord(ch) > 0xFFFF else simple_lower(simple_upper(ch)) for ch in value)


def fold_case(col: Column | str) -> Column:
    """Per-character case fold of a string column (null stays null).

    ASCII text has as many bytes as characters and takes the faster ``lower``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(F.translate(c, *fold_pairs()))


def equals_ignore_case(col: Column | str, value: str) -> Column:
    """True where ``col`` equals ``value`` ignoring case, character by character.

    No trimming and no pattern syntax: ``%`` and ``.*`` are literal text.  A null
    column value never matches.
    """
    return fold_case(col) == fold_case(F.lit(value))


def trim_blanks(col: Column | str) -> Column:
    """Remove leading and trailing space characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))
