"""Tier and level pricing as native array expressions (no UDF).

Each fold walks a short array held in the row with ``aggregate``; the state
is a struct of (remaining units, accumulated cost) in wide decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORK = "decimal(38,10)"
COST = "decimal(28,6)"
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def plain_number(text: Column, to_type: str = "decimal(18,4)") -> Column:
    """Value of a plain non-negative decimal text (no sign, separators or spaces), else NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(to_type))


def up_to_valid(text: Column) -> Column:
    """A tier bound is valid when exactly 'unlimited' or a plain non-negative number of any size."""
    return F.coalesce((text == F.lit("unlimited")) | text.rlike(PLAIN_NUMBER), F.lit(False))


def volume_rate(n: Column, levels: Column, base: Column) -> Column:
    """Rate of the first level (stored order) with from <= n <= to (NULL to is open), else ``base``.

    The count is paired with each level outside the lambda, so the lambda
    refers to no column of the row.
    """
    pairs = F.zip_with(levels, F.array_repeat(n, F.size(levels)), lambda lv, c: F.struct(lv.alias("lv"), c.alias("n")))
    covering = F.filter(pairs, lambda p: (p["lv"]["from"] <= p["n"])
                        & (p["lv"]["to"].isNull() | (p["n"] <= p["lv"]["to"])))
    return F.coalesce(F.get(covering, 0)["lv"]["actionCost"], base)


def marginal_cost(n: Column, levels: Column) -> Column:
    """Fill levels in stored order, each holding to - from + 1 units (unbounded when to is NULL).

    Levels whose width is not positive are skipped; ``from`` sets width only.
    Units beyond a bounded last level are free.
    """
    start = F.struct(n.cast(WORK).alias("remaining"), F.lit(0).cast(WORK).alias("cost"))

    def step(acc, lv):
        width = (lv["to"] - lv["from"] + F.lit(1)).cast(WORK)
        usable = lv["to"].isNull() | (width > 0)
        take = F.when(lv["to"].isNull(), acc["remaining"]).otherwise(F.least(acc["remaining"], width))
        return F.when(usable, F.struct(
            (acc["remaining"] - take).cast(WORK).alias("remaining"),
            (acc["cost"] + take * lv["actionCost"]).cast(WORK).alias("cost"))).otherwise(acc)

    return F.aggregate(levels, start, step, lambda acc: acc["cost"].cast(COST))


def _filling_order(tiers: Column) -> Column:
    """The tiers as numbers, from the lowest ``from`` upward (ties by stored position)."""
    indexed = F.transform(tiers, lambda t, i: F.struct(
        t["from_num_actions"].alias("lo"), i.alias("pos"),
        plain_number(t["up_to_num_actions"]).alias("hi"),
        plain_number(t["up_to_num_actions"]).isNull().alias("open"),  # a cost with an invalid bound is dropped by the callers
        up_to_valid(t["up_to_num_actions"]).alias("valid"),
        t["price_per_unit"].alias("price")))
    return F.array_sort(indexed)  # struct order: (lo, pos, ...) = from ascending, then position


def graduated_units(n: Column, tiers: Column) -> Column:
    """What ``graduated_cost`` adds up: (tier_idx, quantity, unit_price) of every tier that takes units, in filling order."""
    line = "struct<tier_idx:int,quantity:decimal(18,4),unit_price:decimal(28,6)>"
    start = F.struct(n.cast(WORK).alias("remaining"), F.array().cast(f"array<{line}>").alias("lines"))

    def step(acc, t):
        take = F.when(t["open"], acc["remaining"]).otherwise(F.least(acc["remaining"], (t["hi"] - t["lo"]).cast(WORK)))
        taken = F.struct(t["pos"].alias("tier_idx"), take.alias("quantity"), t["price"].alias("unit_price")).cast(line)
        return F.when(acc["remaining"] > 0, F.struct(
            (acc["remaining"] - take).cast(WORK).alias("remaining"),
            F.concat(acc["lines"], F.array(taken)).alias("lines"))).otherwise(acc)

    lines = F.aggregate(_filling_order(tiers), start, step, lambda acc: acc["lines"])
    return F.coalesce(F.filter(lines, lambda x: x["quantity"] != 0), F.array().cast(f"array<{line}>"))


def graduated_cost(n: Column, tiers: Column) -> Column:
    """Contract tiers: sort by from (ties by stored position), each holds up_to - from units.

    Walking while units remain: take = least(remaining, capacity), with an
    'unlimited' tier taking all, as does one whose bound is too large for a
    decimal (10^14 or more).  Units past a bounded last tier are free, no
    tiers cost 0, and any bound that is neither 'unlimited' nor a plain
    non-negative number makes the cost NULL.
    """
    start = F.struct(n.cast(WORK).alias("remaining"), F.lit(0).cast(WORK).alias("cost"))

    def step(acc, t):
        cap = (t["hi"] - t["lo"]).cast(WORK)
        take = F.when(t["open"], acc["remaining"]).otherwise(F.least(acc["remaining"], cap))
        return F.when(acc["remaining"] > 0, F.struct(
            (acc["remaining"] - take).cast(WORK).alias("remaining"),
            (acc["cost"] + take * t["price"]).cast(WORK).alias("cost"))).otherwise(acc)

    cost = F.aggregate(_filling_order(tiers), start, step, lambda acc: acc["cost"].cast(COST))
    all_valid = F.coalesce(F.forall(tiers, lambda t: up_to_valid(t["up_to_num_actions"])), F.lit(True))
    return F.when(tiers.isNull(), F.lit(0).cast(COST)).when(all_valid, cost)
