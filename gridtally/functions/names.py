"""Normalisation and tokenisation of company names for matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Legal forms after removing dots and accents: "S.à r.l." becomes "sa" and "rl".
LEGAL_FORMS = tuple(
    "ab ag and aps as asa bv co company corp corporation dac gmbh inc kg limited llc llp lp ltd "
    "nv oy plc rl sa sarl sas se spa the".split()
)

# Matches parenthesised text and clauses that name other parties.
_QUALIFIER_PATTERN = r"(?s)\([^()]*\)|\b(?:acting for|on behalf of|trading as|t/a)\b.*"

# Accented lowercase Latin letters and their unaccented equivalents.
_ACCENTED_CHARS = "".join(c for c in map(chr, range(0xE0, 0x180)) if c.islower())
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def name_words(name: Column) -> Column:
    """Lowercase and tokenise a name, removing accents, qualifiers, punctuation and legal forms."""
    normalised = translate(
        lower(name), "øł" + _ACCENTED_CHARS, "ol" + _UNACCENTED_CHARS
    )
    cleaned = regexp_replace(
        regexp_replace(normalised, _QUALIFIER_PATTERN, " "), r"[.'’\p{M}]", ""
    )
    words = regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}]+"), 0)
    return F.filter(words, lambda word: ~word.isin(*LEGAL_FORMS))
