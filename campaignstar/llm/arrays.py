"""Array expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"


def words_of(text: Column, between: str = WHITE_SPACE) -> Column:
    """The words of a text, which characters matching `between` separate; none
    for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{between}+"), "")


def with_later(items: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with the one `distance` places later, which is
    NULL for the last ones."""
    return F.zip_with(items, F.slice(items, distance + 1, F.size(items)), combine)


def first_places(items: Column, less: int) -> Column:
    """All but the last `less` elements."""
    return F.slice(items, 1, F.greatest(F.size(items) - less, F.lit(0)))
