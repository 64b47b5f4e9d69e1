"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

END_MARK = "end of the text 7f3a91"
BLANKS = " \t\r\n"


def single_value(text: Column) -> Column:
    """The one JSON value that makes up ``text``, else NULL.

    The text is parsed as the first element of an array that ends in a known
    mark.  A second value, trailing text or a stray closing bracket leaves the
    mark out of place, so none of them is silently ignored.
    """
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{END_MARK}"]'))), "$", "array<variant>")
    marked = F.try_variant_get(F.get(wrapped, 1), "$", "string") == END_MARK
    return F.when((F.size(wrapped) == 2) & marked, F.get(wrapped, 0))


def array_elements(text: Column) -> Column:
    """The elements of the one JSON array that makes up ``text``, else NULL.

    Elements are parsed one by one, so only an element is bound by the size
    limit of a VARIANT, not the whole array.  The known mark takes the place
    behind the last element; where the array ends earlier, it is missing.
    """
    whole_text = F.trim(text, F.lit(BLANKS))
    opened = F.left(whole_text, F.length(whole_text) - 1)
    marked = F.from_json(F.concat(opened, F.lit(f', "{END_MARK}"]')), "array<variant>")
    whole = F.try_variant_get(F.try_element_at(marked, F.lit(-1)), "$", "string") == END_MARK
    return (F.when(~whole_text.endswith("]"), None)
            .when(F.trim(opened, F.lit(BLANKS)) == "[", F.array().cast("array<variant>"))
            .when(whole, F.slice(marked, F.lit(1), F.greatest(F.size(marked) - 1, F.lit(0)))))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects name a key twice, which is valid JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
