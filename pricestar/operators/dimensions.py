"""Dimension maintenance: find the batch's new members and append them with new ids.

Every dimension follows one pattern, driven by its :class:`DimensionSpec`:

1. *members*: the distinct natural keys of the staging table, each with its
   first appearance (smallest ``source_file, line_no``);
2. *new members*: those equal to no stored member (a left anti join; stored
   rows never change);
3. *numbering*: stored maximum id + 1, 2, ... in order of first appearance;
4. *append*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.functions.dates import day_of
from pricestar.model import DATE_DIM, LINE_NO, LOCATION_DIM, SOURCE_FILE, DimensionSpec
from pricestar.operators.keys import assign_sequential_ids


def member_columns(spec: DimensionSpec) -> dict[str, Column]:
    """How each natural-key column of a dimension is computed from a staged row."""
    if spec.natural_key == DATE_DIM.natural_key:
        return {"date_value": day_of("date")}
    return {key: F.col(src) for key, src in spec.source.items()}


def members(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct natural keys of the batch with their first appearance.

    The first line in each file is a plain number, which Spark aggregates by hashing.  Only one row per
    key and file is left for the minimum over file names, which takes a sort.
    """
    cols = member_columns(spec)
    first = F.min(F.struct(F.col(SOURCE_FILE), F.col(LINE_NO))).alias("_first")
    return (staged.select(SOURCE_FILE, LINE_NO, *[c.alias(k) for k, c in cols.items()])
            .groupBy(*cols, SOURCE_FILE).agg(F.min(LINE_NO).alias(LINE_NO))
            .groupBy(*cols).agg(first)
            .select(*cols, F.col("_first." + SOURCE_FILE).alias(SOURCE_FILE),
                    F.col("_first." + LINE_NO).alias(LINE_NO)))


def new_members(batch_members: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members equal to no stored member; comparison is exact, case and spaces included."""
    keys = list(spec.natural_key)
    return batch_members.join(stored.select(*keys), keys, "left_anti")


def attributes(spec: DimensionSpec, fill_region: bool = False) -> dict[str, Column]:
    """Columns a new member stores besides its id and natural key."""
    if spec.natural_key == DATE_DIM.natural_key:
        return {"year": F.year("date_value"), "month": F.month("date_value"),
                "day": F.dayofmonth("date_value")}
    if spec.natural_key == LOCATION_DIM.natural_key:
        return {"region": F.col("admin1") if fill_region else F.lit(None).cast("string")}
    return {}


def number_members(new: DataFrame, spec: DimensionSpec, start: int,
                   fill_region: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give new members ids after ``start`` in order of first appearance, as table rows.

    ``keep`` names columns of the members that the rows carry besides.
    """
    numbered = assign_sequential_ids(new, spec.surrogate_key,
                                     [F.col(SOURCE_FILE), F.col(LINE_NO)], start)
    extra = attributes(spec, fill_region)
    return numbered.select(*keep, *[
        (extra[f.name] if f.name in extra else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields])


@dataclass
class DimensionLoad:
    """Outcome of one dimension load."""

    spec: DimensionSpec
    start: int
    added: int
    rows: DataFrame


def load_dimension(warehouse, staged: DataFrame, spec: DimensionSpec,
                   fill_region: bool = False) -> DimensionLoad:
    """Append the batch's new members of one dimension and return them.

    The returned rows are read back from the table (ids above the old maximum),
    so they stay correct after the append.  A batch without new members is
    found by one small job and writes nothing.
    """
    stored, start = warehouse.read(spec.table), warehouse.last_id(spec.table)
    new = new_members(members(staged, spec), stored, spec)
    if new.limit(1).count() == 0:
        return DimensionLoad(spec, start, 0, stored.where(F.lit(False)))
    rows = number_members(new, spec, start, fill_region).checkpoint(eager=True)
    added = rows.count()
    warehouse.append(spec.table, rows, start + added)
    appended = warehouse.read(spec.table).where(F.col(spec.surrogate_key) > F.lit(start))
    return DimensionLoad(spec, start, added, appended)
