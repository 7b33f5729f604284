"""Removing people from tables, also where free text mentions them.

The numbers to look for travel inside the functions below, not as literals, so
neither query plans nor event logs show them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)
_SPACE = re.compile(r"[ \t\r\n]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_JSON = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def plain_numbers(persons: list[str | None]) -> list[str]:
    """Identity numbers without spaces around them and in upper case; empty ones are left out."""
    plain = {p.strip(" \t\r\n").translate(_UPPER) for p in persons if p is not None}
    return sorted(plain - {""})


def mentions(numbers: list[str]) -> Callable[[str | None], bool]:
    """A test whether a text holds any of the numbers, in one pass over the text however many there are."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for number in numbers:
        automaton.add_word(number)
    automaton.make_automaton()

    def test(text: str | None) -> bool:
        return isinstance(text, str) and next(automaton.iter(text.translate(_UPPER)), None) is not None

    return test


def without_elements(text: str, unwanted: Callable[[str], bool]) -> str | None:
    """A JSON array's text less its unwanted elements, else as it was; None if the text is no JSON array."""
    opening = _SPACE.match(text).end()
    if text[opening:opening + 1] != "[":
        return None
    start, kept = opening + 1, []
    end = _SPACE.match(text, start).end()
    while text[end:end + 1] != "]":
        try:
            end = _SPACE.match(text, _JSON.raw_decode(text, _SPACE.match(text, start).end())[1]).end()
        except (ValueError, RecursionError):
            return None
        kept.append(text[start:end])
        if text[end:end + 1] != ",":
            break
        start = end + 1
    if text[end:end + 1] != "]" or _SPACE.fullmatch(text, end + 1) is None:
        return None
    if not kept:
        return text
    return text[:opening + 1] + ",".join(e for e in kept if not unwanted(e)) + text[end:]


def _mentioned(numbers: list[str], texts: list[str]) -> Column:
    """Whether any of the columns mentions one of the numbers."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        test = mentions(numbers)
        for batch in batches:
            yield pd.Series([any(map(test, row)) for row in zip(*(batch[c] for c in batch))], dtype=bool)

    return F.pandas_udf(search, "boolean")(F.struct(*texts))


def _shortened(numbers: list[str], text: str) -> Column:
    """The column, with JSON arrays less the elements that mention one of the numbers."""
    def shorten(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        test = mentions(numbers)
        for batch in batches:
            yield pd.Series([(without_elements(t, test) or t) if test(t) else t for t in batch], dtype=object)

    return F.pandas_udf(shorten, "string")(text)


def mark_people(table: DataFrame, persons: list[str | None], arrays: str | None = None) -> DataFrame:
    """The table with ``_removed`` and ``_changed``: which rows must go, and which lost a part.

    A row goes if any of its string columns mentions a listed person anywhere, in upper or lower case.
    Where the column ``arrays`` holds a JSON array, only the elements that mention one go;
    all other text stays as it was.  Without persons nothing is marked.
    """
    numbers = plain_numbers(persons)
    if not numbers:
        return table.select("*", F.lit(False).alias("_removed"), F.lit(False).alias("_changed"))
    texts = [f.name for f in table.schema.fields if f.dataType.typeName() == "string"]
    changed = F.lit(False)
    if arrays:
        table = table.withColumn("_before", F.col(arrays)).withColumn(arrays, _shortened(numbers, arrays))
        changed = ~F.col(arrays).eqNullSafe(F.col("_before"))
    marked = table.withColumn("_removed", _mentioned(numbers, texts))
    return marked.withColumn("_changed", ~F.col("_removed") & changed).drop("_before")
