"""Plain values from business attributes, whose texts are written as Python literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r"""u?'[^'"\\]*+'"""
_ITEM = rf" *+({_QUOTED}) *+: *+({_QUOTED}|[A-Za-z0-9.\-]++) *+"
_DICTIONARY = rf"\A\{{(?: *+|{_ITEM}(?:,{_ITEM})*+)\}}\z"


def _unquoted(text: Column) -> Column:
    return F.regexp_replace(text, r"\Au?'|'\z", "")


def _plain(text: Column) -> Column:
    """None becomes null, quoted text loses its quotes, and all else stays."""
    quoted = text.rlike(rf"\A{_QUOTED}\z")
    return F.when(quoted, _unquoted(text)).when(text != "None", text)


def attribute_details(raw: DataFrame) -> DataFrame:
    """Distinct ``business_id``, ``attribute``, ``part`` and ``value`` of every entry of the attribute maps.

    A dictionary gives a row for each item, with the item's key as ``part``; of a repeated key the last
    item counts, and an empty dictionary gives no row.  Broken and nested dictionaries stay as they are.
    """
    entries = raw.select("business_id", F.explode("attributes").alias("attribute", "text"))
    keys, values = (F.regexp_extract_all("text", F.lit(_ITEM), group) for group in (1, 2))
    items = F.transform(F.zip_with(keys, values, lambda key, value: F.struct(_unquoted(key).alias("part"), value.alias("text"))),
                        lambda item, i: F.struct(item["part"].alias("part"), i.alias("i"), item["text"].alias("text")))
    # the sorted items stand in an array of their own, so that the inner function reads them without building them anew
    last = F.flatten(F.transform(F.array(F.array_sort(items)), lambda all_items: F.filter(
        all_items, lambda item, i: ~F.get(all_items, i + 1)["part"].eqNullSafe(item["part"]))))
    last = F.transform(last, lambda item: F.struct(item["part"].alias("part"), item["text"].alias("text")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("part"), F.col("text").alias("text")))
    read = entries.select("business_id", "attribute", F.explode(
        F.when(F.col("text").rlike(_DICTIONARY), last).otherwise(whole)).alias("item"))
    return read.select("business_id", "attribute", "item.part", _plain(F.col("item.text")).alias("value")).distinct()
