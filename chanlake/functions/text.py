"""Term extraction and pattern search over message texts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 45 default stop words dropped from term counts.
STOP_WORDS = (
    "the", "a", "an", "is", "are", "was", "were", "to", "for", "of", "in", "on", "at", "and", "or", "with", "this",
    "that", "it", "as", "by", "from", "be", "we", "you", "your", "our", "us", "have", "has", "will", "available",
    "price", "etb", "call", "now", "new", "please", "contact", "more", "info", "information", "order", "free",
    "delivery",
)

# A term is a maximal run of three or more ASCII letters in the lower-cased text.
TERM_PATTERN = "[a-z]{3,}"


def terms(text: Column) -> Column:
    """All terms of a text, repeats kept, in text order.

    Lower-casing is Unicode-aware; accented and non-Latin letters, digits and '_' end a run,
    so 'café' gives 'caf' and 'item_code' gives 'item' and 'code'.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def is_stop_word(term: Column, stop_words=STOP_WORDS) -> Column:
    return term.isin(list(stop_words))


def like_pattern(query: str) -> str:
    """The LIKE pattern '%query%' for a user query, lower-cased.

    In the query '%' and '_' stay wildcards and a backslash makes the next character literal; at the end of the query
    that is the closing '%'. Spark's LIKE accepts a backslash only before '%', '_' or another backslash, so it is
    dropped before any other character, which is literal anyway.
    """
    if query is None or len(query) < 2:
        raise ValueError("query needs at least 2 characters")
    return re.sub(r"\\(.)", lambda m: m[0] if m[1] in "%_\\" else m[1], f"%{query}%", flags=re.DOTALL).lower()


def matches_query(text: Column, query: str) -> Column:
    """Case-insensitive match of a text against '%query%' (both sides lower-cased)."""
    return F.lower(text).like(like_pattern(query))
