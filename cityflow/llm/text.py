"""Column expressions over raw text, shared by the text operators.

White space is exactly the space and the characters tab to carriage return; everything between
is a word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a text, in order."""
    return F.array_remove(F.split(or_empty(text), SPACE_RUN), "")


def without(text: Column, characters: str) -> Column:
    """The text with every occurrence of the given single characters deleted."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """64-bit key of a row by its id and text; tells rows apart that wrongly share an id."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most this many rows at a time to Python; texts are long and its memory is shared."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
