"""Texts within a few edits of each other, found by equality joins.

If two texts are ``n`` edits apart, deleting at most ``n`` characters from each
can make them equal. So every text is listed under all its forms with up to
``n`` characters deleted, equal forms are joined, and only those pairs are
measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_less(text: Column) -> Column:
    """Every form of a text with one character deleted."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    return F.coalesce(F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))), F.array())


def deletions(text: Column, most: int) -> Column:
    """The distinct forms of a text with at most ``most`` characters deleted."""
    forms = F.array(text)
    for _ in range(most):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, _one_less))))
    return forms


def similar_texts(left: DataFrame, right: DataFrame, left_col: str, right_col: str, most_edits: int) -> DataFrame:
    """``left_col, right_col, edits`` for all distinct texts of both sides at most ``most_edits`` apart.

    ``right`` is the list to match against. A text has about half its length
    squared in forms, so texts of ``left`` that are longer than any match can be
    are left out first. NULL and empty texts match nothing.
    """
    known = right.select(right_col).where(F.length(right_col) > 0).distinct()
    longest = known.agg(F.max(F.length(right_col))).scalar()
    texts = left.select(left_col).where((F.length(left_col) > 0) & (F.length(left_col) <= longest + most_edits)).distinct()
    listed = [side.withColumn("form_key", F.explode(deletions(F.col(name), most_edits))) for side, name in ((texts, left_col), (known, right_col))]
    pairs = listed[0].join(listed[1], "form_key").select(left_col, right_col).distinct()
    return pairs.withColumn("edits", F.levenshtein(left_col, right_col)).where(F.col("edits") <= most_edits)
