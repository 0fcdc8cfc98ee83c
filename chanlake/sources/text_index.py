"""Which files can hold a search text, by the strings of three characters that their texts contain.

A search for '%vitamin%' can only match in a file that holds 'vit', 'ita', 'tam', 'ami' and 'min'. The index has one row for
each file and string, sorted by string, so a search reads a few row groups of it and then only the files that hold all
its strings. Files that hold them apart from each other are read in vain, but none with a match is missed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.text import like_pattern

WIDTH = 3
ANY_TEXT = ""  # entered for every file; a search without three characters in a row finds all of them
_PIECE = 4096  # texts are cut into pieces of so many characters, which share two with the next one, to bound a row's strings


def needed_strings(query: str) -> list[str]:
    """The strings that the lower-cased text of each match of a query holds; '%' and '_' are wildcards, as in the search."""
    runs = re.findall(r"(?:\\.|[^%_\\])+", like_pattern(query), flags=re.DOTALL)
    literal = [re.sub(r"\\(.)", r"\1", run, flags=re.DOTALL) for run in runs]
    return sorted({ANY_TEXT} | {run[i:i + WIDTH] for run in literal for i in range(len(run) - WIDTH + 1)})


def _strings(text: Column) -> Column:
    """All strings of three characters, overlapping ones included."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{WIDTH}}}))"), 1)


def text_strings(rows: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """Each string of the lower-cased texts once for each value of `keys`, such as the name of the file: (string, *keys).

    Null and empty texts have only the string that stands for any text.
    """
    pieces = F.regexp_extract_all(F.lower(F.col(text)), F.lit(f"(?s)(?=(.{{1,{_PIECE + WIDTH - 1}}})).{{1,{_PIECE}}}"), 1)
    cut = rows.select(*keys, F.explode_outer(pieces).alias("piece"))
    found = F.array_distinct(F.concat(F.array(F.lit(ANY_TEXT)), _strings(F.coalesce("piece", F.lit("")))))
    return cut.select(F.explode(found).alias("string"), *keys).distinct()


def holding_all(index: DataFrame, strings: list[str], keys: list[str]) -> DataFrame:
    """The values of `keys` that the index has with every one of the given strings."""
    hits = index.where(F.col("string").isin(strings)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return hits.where(F.col("n") == len(strings)).drop("n")
