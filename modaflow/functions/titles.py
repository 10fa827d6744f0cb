"""Words of product titles, compared without case, accents, punctuation or order."""
from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W_]+")


def plain_text(text: str) -> str:
    """Compatibility decomposition, combining marks dropped, lower case."""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M")).lower()


def title_words(title: Column | str) -> Column:
    """The different words of a title (unbroken letters and digits) in order; none for a null title.

    Spark has no compatibility decomposition, so this runs in Python: call it on distinct titles.
    """
    @F.pandas_udf("array<string>")
    def words(titles: pd.Series) -> pd.Series:
        return titles.map(lambda text: sorted(set(_WORD.findall(plain_text(text or "")))))

    return words(title)


def plain_words(text: Column | str) -> Column:
    """A text as :func:`plain_text` gives it, with one space between words and none around. Call it on distinct texts, too."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: " ".join(plain_text(value).split()), na_action="ignore")

    return plain(text)
