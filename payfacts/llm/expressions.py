"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def white_space_words(text: Column) -> Column:
    """The runs of characters between ASCII white space; an empty array for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def record(docs: DataFrame) -> Column:
    """A whole row as one struct, so that columns added beside it cannot clash with its own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
