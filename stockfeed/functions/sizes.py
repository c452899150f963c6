"""Column expressions over the 13 size slots of a stock record.

A record has a gross and a held column for each slot; aggregated records have two *size arrays*
instead. Expressions that span all slots are built as SQL strings, which Spark parses in one call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    explode,
    expr,
    greatest,
    lit,
    transform,
    when,
    zip_with,
)

SLOTS = tuple(range(1, 14))
PARENT_SLOT = len(SLOTS) + 1
GROSS_COLUMNS = tuple(f"q{10 + slot}" for slot in SLOTS)
HELD_COLUMNS = tuple(f"ly{10 + slot}" for slot in SLOTS)
QUANTITY_COLUMNS = GROSS_COLUMNS + HELD_COLUMNS

# Template for slot_exprs: a size is sellable if its gross stock is positive and exceeds held stock.
IS_SELLABLE = "{gross} > greatest({held}, 0)"


def row_total(columns: Iterable[str] = GROSS_COLUMNS) -> Column:
    """Sum the columns row-wise, treating nulls as 0 and including negatives."""
    return expr(" + ".join(f"coalesce({name}, 0L)" for name in columns))


def positive_total(columns: Iterable[str] = GROSS_COLUMNS) -> Column:
    """Sum the positive values row-wise."""
    return expr(" + ".join(f"greatest({name}, 0L)" for name in columns))


def slot_sums(columns: Iterable[str] = QUANTITY_COLUMNS) -> list[Column]:
    """Return one sum per column, aliased to the column name; null if all its inputs are null."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def positive_sums() -> list[Column]:
    """Return one sum of positive gross values per slot, aliased to the column name."""
    return [expr(f"sum(greatest({name}, 0L)) AS {name}") for name in GROSS_COLUMNS]


def slot_exprs(template: str) -> list[str]:
    """Render a SQL template for each slot, substituting ``{slot}``, ``{gross}`` and ``{held}``."""
    return [
        template.format(slot=slot, gross=gross, held=held)
        for slot, gross, held in zip(SLOTS, GROSS_COLUMNS, HELD_COLUMNS, strict=True)
    ]


def slot_array(template: str) -> Column:
    """Build an array with one element per slot; see ``slot_exprs``."""
    return expr(f"array({', '.join(slot_exprs(template))})")


def explode_slots() -> Column:
    """Explode into one row per slot number."""
    return explode(slot_array("{slot}"))


def any_slot(template: str) -> Column:
    """Check whether a predicate holds for any slot, never returning null; see ``slot_exprs``."""
    return expr(f"coalesce({' OR '.join(slot_exprs(f'({template})'))}, false)")


def sellable_total() -> Column:
    """Sum a row's sellable units across all sizes."""
    units_template = f"if({IS_SELLABLE}, {{gross}} - coalesce({{held}}, 0L), 0L)"
    return expr(" + ".join(slot_exprs(units_template)))


def sellable_mask() -> Column:
    """Build a bitmask of the slots in which a row has sellable stock."""
    return expr(" | ".join(slot_exprs(f"if({IS_SELLABLE}, shiftleft(1, {{slot}}), 0)")))


def net_quantity(gross: Column, held: Column, clamp_negative: bool = False) -> Column:
    """Return the feed quantity: gross minus held if gross is positive, else 0. May be negative."""
    net = when(gross > 0, gross - coalesce(held, lit(0))).otherwise(0)
    return greatest(net, lit(0)) if clamp_negative else net


def size_in_stock(quantity: Column) -> Column:
    """Return the in-stock flag for a size: 1 for any non-zero quantity."""
    return (quantity != 0).cast("int")


def size_arrays(template: str = "{}") -> list[Column]:
    """Build the ``gross`` and ``held`` arrays, applying a template like 'sum({})' to each column.

    Carrying two arrays through several joins keeps the query plan far smaller than 26 columns.
    """
    return [
        expr(
            f"array({', '.join(f'bigint({template.format(c)})' for c in columns)}) AS {name}"
        )
        for name, columns in (("gross", GROSS_COLUMNS), ("held", HELD_COLUMNS))
    ]


def net_quantity_array(clamp_negative: bool = False) -> Column:
    """Compute ``net_quantity`` for every slot of a row with size arrays."""
    return zip_with("gross", "held", lambda g, h: net_quantity(g, h, clamp_negative))


def parent_in_stock(from_sizes: bool = False, clamp_negative: bool = False) -> Column:
    """Return the in-stock flag for a style-colour with size arrays.

    The flag is 1 if any size has gross stock, held or not. With ``from_sizes`` it is 1 only if at
    least one size is flagged as in stock.
    """
    if from_sizes:
        return array_max(transform(net_quantity_array(clamp_negative), size_in_stock))
    return expr("if(array_max(gross) > 0, 1, 0)")


def has_sizes() -> Column:
    """Check whether a row with size arrays has at least one size, even if sold out."""
    return expr("array_max(gross) IS NOT NULL")


def feed_row_count() -> Column:
    """Count the feed rows for a rollup row: one per non-null size, plus its parent if any."""
    return expr("size(array_compact(gross)) + if(parent_sku != '', 1L, 0L)")
