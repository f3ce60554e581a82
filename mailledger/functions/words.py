"""Words of a text, as the mailbox search tells them apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}_]+"


def folded(text: Column) -> Column:
    """``text`` in lower case, each character by itself.

    Only two characters need care: ``lower`` makes two of a dotted capital I, and chooses the
    form of a sigma by its place in the word.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def words_in(text: Column) -> Column:
    """Maximal runs of letters, digits and underscores, :func:`folded`, in text order; none for NULL."""
    return F.coalesce(F.regexp_extract_all(folded(text), F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))
