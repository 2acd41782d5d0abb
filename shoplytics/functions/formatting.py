"""Rendering of percentages and JSON values for reports and served entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a percentage with two decimals, e.g. ``'12.34%'``.

    Rounding is half to even on the exact ratio, so 1/32 gives ``'3.12%'`` and
    1/8 gives ``'12.50%'``. The ratio is a decimal with 16 places, which keeps
    ties exact and cannot fake one for counts below 10**13; a count of 10**15
    or more fails the cast rather than round wrongly. A zero denominator gives
    null.
    """
    ratio = ((numerator.cast("decimal(17,0)") * F.lit(100)).cast("decimal(17,0)")
             / denominator.cast("decimal(15,0)"))
    return F.when(denominator > F.lit(0), F.concat(F.bround(ratio, 2).cast("string"), F.lit("%")))


def json_pairs(entries: Column, key_field: str, value_field: str) -> Column:
    """An array of structs to a JSON array of one-key objects, in array order.

    ``[{"4":27},{"1":26}]``: the key is ``key_field`` as text and the value is
    ``value_field`` as a JSON number. No blanks are written.
    """
    return F.to_json(F.transform(
        entries, lambda e: F.create_map(e[key_field].cast("string"), e[value_field])))
