"""Record ids for newly submitted plans: the name's slug, or the lowest free numbered suffix.

Forms are taken in (submitted_at, form_id) order; the taken ids are all
stored ids plus those given to earlier forms.

The i-th form of a slug takes the i-th free one of ``slug, slug_001, slug_002,
...``, which a running count of the taken numbers gives.  Only an id like
'acme_001' can be wanted from two sides: as the second id of 'acme', and by a
form named 'Acme 001'.  Once that form has come, the id is taken either way, so
it is enough to know whether 'acme' got there first.  That is settled ahead,
for such slugs alone and without their forms.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUFFIXED = r"^(.*)_([0-9]{3,})$"


def slug(name: F.Column) -> F.Column:
    """Lower-case, white-space runs to '_', then drop all but a-z, 0-9 and '_'."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"(?U)\s+", "_"), "[^a-z0-9_]", "")


def family(s: F.Column) -> F.Column:
    return F.regexp_replace(s, "(_[0-9]{3,})+$", "")


def suffixed_id(base: F.Column, k: F.Column) -> F.Column:
    return F.when(k == 0, base).otherwise(F.concat(base, F.lit("_"), F.format_string("%03d", k)))


def _numbered(ids: DataFrame, column: str) -> DataFrame:
    """The rows whose id is another slug's k-th one, with that ``base_slug`` and ``k``."""
    digits = F.regexp_extract(column, SUFFIXED, 2)
    canonical = F.format_string("%03d", digits.cast("long")) == digits
    return (ids.where(F.col(column).rlike(SUFFIXED) & (F.length(digits) <= 18) & canonical & (digits != "000"))
            .withColumns({"k": digits.cast("long"), "base_slug": F.regexp_extract(column, SUFFIXED, 1)}))


def _settle(contested: pd.DataFrame) -> pd.DataFrame:
    """Who gets each contested id of one family, shorter slugs first: the number that is taken for the other side."""
    contested = contested.assign(length=contested["base_slug"].str.len()).sort_values(["length", "base_slug", "k"])
    lost, out, base, skipped = set(), [], None, 0
    for row in contested.itertuples(index=False):
        if row.base_slug != base:
            base, skipped = row.base_slug, int(row.base_slug in lost)
        if row.k - row.taken_below - skipped >= row.forms_before:
            skipped += 1
            out.append((base, row.k))
        else:
            lost.add(row.own_slug)
            out.append((row.own_slug, 0))
    return pd.DataFrame(out, columns=["base_slug", "k"])


def _contested_numbers(forms: DataFrame, taken: DataFrame) -> DataFrame:
    """Numbers (base_slug, k) that are taken because a form of another slug gets the id first."""
    at = F.struct("submitted_at", "form_id")
    slugs = forms.groupBy("base_slug").agg(F.min(at).alias("at"))
    contested = (_numbered(slugs.withColumnRenamed("base_slug", "own_slug"), "own_slug")
                 .join(slugs.select("base_slug"), "base_slug", "left_semi")
                 .join(taken, ["base_slug", "k"], "left_anti"))
    bases = contested.select("base_slug").distinct()
    before = Window.partitionBy("base_slug").orderBy("at")
    below = Window.partitionBy("base_slug").orderBy("k")
    none = F.lit(None).cast("string").alias("own_slug")
    arrivals = forms.join(bases, "base_slug", "left_semi").select("base_slug", F.lit(None).cast("long").alias("k"), none, at.alias("at"))
    ranked = (arrivals.unionByName(contested.select("base_slug", "k", "own_slug", "at"))
              .withColumn("forms_before", F.count_if(F.col("own_slug").isNull()).over(before)).where("own_slug IS NOT NULL"))
    numbers = taken.join(bases, "base_slug", "left_semi").select("base_slug", "k", none, F.lit(0).cast("long").alias("forms_before"))
    counted = (numbers.unionByName(ranked.select("base_slug", "k", "own_slug", "forms_before"))
               .withColumn("taken_below", F.count_if(F.col("own_slug").isNull()).over(below)).where("own_slug IS NOT NULL"))
    return (counted.withColumn("family", family(F.col("base_slug"))).groupBy("family")
            .applyInPandas(_settle, "base_slug string, k long"))


def assign_plan_ids(forms: DataFrame, plans: DataFrame) -> DataFrame:
    """A record id for every 'create' form."""
    creates = forms.where(F.col("mode") == "create").select("form_id", "submitted_at", slug(F.col("companyname")).alias("base_slug"))
    stored = plans.where(F.col("companyID").isNotNull()).select("companyID").distinct()
    taken = (stored.select(F.col("companyID").alias("base_slug"), F.lit(0).cast("long").alias("k"))
             .unionByName(_numbered(stored, "companyID").select("base_slug", "k"))
             .join(creates.select("base_slug").distinct(), "base_slug", "left_semi"))
    taken = taken.unionByName(_contested_numbers(creates, taken))
    # free candidates before the j-th taken number
    order = Window.partitionBy("base_slug").orderBy("k")
    taken_marks = taken.select("base_slug", (F.col("k") - (F.row_number().over(order) - 1)).alias("key"),
                               F.lit(0).alias("kind"), F.lit(None).cast("long").alias("form_id"))
    by_time = Window.partitionBy("base_slug").orderBy("submitted_at", "form_id")
    form_marks = creates.select("base_slug", (F.row_number().over(by_time) - 1).cast("long").alias("key"),
                                F.lit(1).alias("kind"), "form_id")
    running = Window.partitionBy("base_slug").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    marks = taken_marks.unionByName(form_marks).withColumn("taken_before", F.count_if(F.col("kind") == 0).over(running))
    picked = marks.where(F.col("kind") == 1).withColumn("k", F.col("key") + F.col("taken_before"))
    return picked.select("form_id", "base_slug", suffixed_id(F.col("base_slug"), F.col("k")).alias("companyID"))
