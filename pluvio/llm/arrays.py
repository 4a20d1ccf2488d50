"""Array expressions that stay cheap on very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of ints, what ``merge`` makes of all values before it, starting from 0.

    Values are merged within blocks and then over blocks, which keeps very long arrays cheap.
    """

    def through(blocks: Column, totals: Column) -> Column:
        def block(own: Column, b: Column) -> Column:
            return let(F.aggregate(F.slice(totals, F.lit(1), b), F.lit(0), merge), lambda start: F.transform(own, lambda _, i: F.aggregate(F.slice(own, F.lit(1), i), start, merge)))

        return F.flatten(F.transform(blocks, block))

    def cut(values: Column) -> Column:
        last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
        return let(blocks, lambda blocks: let(F.transform(blocks, lambda own: F.aggregate(own, F.lit(0), merge)), lambda totals: through(blocks, totals)))

    return let(values, cut)
