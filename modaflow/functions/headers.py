"""Column-name normalization for text feeds whose headers come from spreadsheets."""
from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame


def normalize_header(name: str) -> str:
    """NFKD, drop non-ASCII, trim, lower-case, whitespace runs to ``_``, drop other non-word characters.

    ``Situação Pedido`` gives ``situacao_pedido``; ``Price (BRL)`` gives ``price_brl``.
    """
    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    text = text.strip().lower()
    text = re.sub(r"\s+", "_", text)
    return re.sub(r"[^A-Za-z0-9_]", "", text)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames every column with :func:`normalize_header`; two names that collide are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return df.toDF(*names)
