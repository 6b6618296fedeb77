"""Spellings of the same name: plain forms, and values that differ by one character."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.graph import connected_groups

#: Shorter values may differ by one character and still mean different things.
SHORTEST_ALIKE = 5


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """Lower-case letters with accents, and the letters without."""
    parts = ((chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0x80, sys.maxunicode + 1) if chr(c).islower())
    pairs = [(letter, form[0]) for letter, form in parts if len(form) > 1 and all(map(unicodedata.combining, form[1:]))]
    return "".join(p[0] for p in pairs), "".join(p[1] for p in pairs)


def plain_form(text: Column) -> Column:
    """Text without accents, in lower case, with single spaces and none at either end."""
    letters = F.regexp_replace(F.translate(F.lower(text), *accented_letters()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, r"(?U)\s+", " "))


def one_apart(values: DataFrame, shortest: int = SHORTEST_ALIKE) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``value`` rows that differ by one character
    added, removed or replaced.

    Two such values are equal once the right character is taken out of one or
    both, so values are compared only if they share what is left.
    """
    value = F.col("value")
    without = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(
        value, i + 1, F.length(value))))
    keys = (values.where(F.length(value) >= shortest).select("value", F.explode(F.array_distinct(F.concat(F.array(value), without))).alias("rest")))
    return (keys.select(value.alias("a"), "rest").join(keys.select(value.alias("b"), "rest"), "rest")
            .where("a < b").where(F.levenshtein("a", "b") == 1).select("a", "b").distinct())


def group_spellings(values: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Group the distinct ``value`` rows that mean the same: ``value``, ``meaning``.

    Values belong together if their plain forms are equal or one character
    apart, or if an alias links them, also by way of other values.
    """
    spark = values.sparkSession
    forms = values.select("value", plain_form(F.col("value")).alias("form")).checkpoint()
    plain = forms.select(F.col("form").alias("value")).distinct()
    named = spark.createDataFrame(list(aliases.items()), "short STRING, long STRING").select(
        plain_form(F.col("short")).alias("a"), plain_form(F.col("long")).alias("b"))
    groups = connected_groups(plain.select(F.col("value").alias("node")), one_apart(plain).unionByName(named))
    return forms.join(groups, forms["form"] == groups["node"]).select("value", F.col("group").alias("meaning"))
