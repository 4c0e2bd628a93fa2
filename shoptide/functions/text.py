"""Search-text tokenisation as one regular expression.

Search texts mix Han and other scripts.  Tokens are maximal runs of letters
or digits; a Han run is kept apart from other runs and is cut left to right
by the longest dictionary word that matches at each position, with a single
character as the fallback.  Java regular expressions try alternatives in
order, so listing the dictionary words longest first before the
single-character alternative gives exactly that greedy longest match, and
the whole tokenisation stays a JVM-side ``regexp_extract_all``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters or digits that are not Han; Han characters, one at a time.
OTHER_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_CHAR = r"\p{IsHan}"


def _quote(word: str) -> str:
    return r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"


def token_pattern(words: Iterable[str]) -> str:
    """The tokenising pattern for a word list (longest words tried first).

    Only Han runs are cut by the list, so a word with an ASCII letter or digit is
    left out: it would cut longer words that contain it.
    """
    uniq = sorted(
        {w.lower() for w in words if w and not any(c.isascii() for c in w)}, key=lambda w: (-len(w), w)
    )
    parts = [_quote(w) for w in uniq] + [HAN_CHAR, OTHER_RUN]
    return "(?:" + "|".join(parts) + ")"


def tokens(text: Column, pattern: str) -> Column:
    """Array of tokens of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0))
