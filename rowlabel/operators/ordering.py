"""Work along the order of a table too large for one task: totals so far, latest values.

The rows are dealt to sorted partitions and written. Each partition then works on its own
rows; what the partitions before it end with is carried over in a row put in front of them, one
for each group that goes on. So one group, such as a customer with a third of all orders, is
spread over as many tasks as its size asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowlabel.session import materialize


def _laid_out(frame: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The rows in sorted partitions, numbered: _part, and _seat across all of them."""
    laid = frame.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid = materialize(laid.withColumn("_seat", F.monotonically_increasing_id()), frame.sparkSession, "sorted")
    return laid.withColumn("_part", F.shiftright("_seat", 33))  # the upper bits of a seat number its partition


def _beginning_with(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """Rows with what their group carries over from earlier partitions in front of them, in a row of its own (_seat -1)."""
    return rows.unionByName(carried.withColumn("_seat", F.lit(-1).cast("long")), allowMissingColumns=True)


def running_totals(frame: DataFrame, order: Sequence[str | Column], totals: dict[str, Column],
                   within: Sequence[str] = (), before: bool = False) -> DataFrame:
    """Add running totals in the given order: each row's own value and all before it.

    ``totals`` maps new column names to the whole numbers to add up; a null counts as 0. With
    ``within``, every group has totals of its own. Rows are dealt to sorted partitions first;
    each partition adds up its own rows, starting from the totals of the partitions before it. So a
    group may be as large as the table. Rows that tie in ``order`` follow each other in any order.
    With ``before``, columns named before_ and the total's name leave out the row and all that tie with it.
    """
    laid = _laid_out(frame, [*within, *order]).withColumns({f"_own_{name}": F.coalesce(value, F.lit(0)).cast("long") for name, value in totals.items()})
    parts = laid.groupBy("_part", *within).agg(*[F.sum(f"_own_{name}").alias(name) for name in totals])
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", *within, *[F.sum(name).over(earlier).alias(f"_own_{name}") for name in totals])
    rows = _beginning_with(laid, carried.dropna(subset=[f"_own_{name}" for name in totals]))
    in_order = Window.partitionBy("_part", *within).orderBy("_seat")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: F.sum(f"_own_{name}").over(so_far) for name in totals})
    added = list(totals)
    if before:
        place = F.struct(*order)
        ties = (F.lag("_seat").over(in_order) >= 0) & place.eqNullSafe(F.lag(place).over(in_order))
        summed = summed.withColumn("_ties", F.coalesce(ties, F.lit(False)))
        summed = summed.withColumns({f"before_{name}": F.last(F.when(~F.col("_ties"), F.col(name) - F.col(f"_own_{name}")), ignorenulls=True).over(so_far)
                                     for name in totals})
        added += [f"before_{name}" for name in totals]
    return summed.where("_seat >= 0").select(*frame.columns, *added)


def join_as_of(left: DataFrame, right: DataFrame | Sequence[str], by: str, left_time: str | Column, right_time: str, ties: Sequence[str] = (),
               name: str = "latest") -> DataFrame:
    """Add to each left row the latest right row with the same ``by`` that is not after it.

    It comes as a struct called ``name``, null if there is none. Right rows of the same time go
    by the columns ``ties``, the greatest one counts. Rows whose ``by`` is null find nothing;
    right rows without a time are ignored. Both tables are sorted together once, so the cost
    does not grow with the number of right rows per key. To look up rows of the left table
    itself, give the names of the columns to find as ``right``; the table is then read once.
    """
    table = right if isinstance(right, DataFrame) else left
    columns = table.columns if table is right else right
    nothing = F.lit(None)

    def entry(at: str | Column, asks: int, tie: Sequence[Column], row: Column, found: Column) -> list[Column]:
        """Of entries at the same time, those that ask come last."""
        return [F.col(by).alias("_by"), (F.col(at) if isinstance(at, str) else at).alias("_at"),
                F.struct(F.lit(asks).alias("_asks"), *[c.alias(t) for c, t in zip(tie, ties)]).alias("_tie"), row.alias("_row"), found.alias("_found")]

    found_type = table.select(*columns).schema
    event = entry(right_time, 0, [F.col(t) for t in ties], nothing.cast(left.schema), F.struct(*columns))
    asked = entry(left_time, 1, [nothing.cast(table.schema[t].dataType) for t in ties], F.struct(*left.columns), nothing.cast(found_type))
    is_event = F.col(by).isNotNull() & F.col(right_time).isNotNull()
    if table is right:
        entries = right.where(is_event).select(*event).union(left.select(*asked))
    else:
        entries = left.select(F.inline(F.array_compact(F.array(F.when(is_event, F.struct(*event)), F.struct(*asked)))))
    laid = _laid_out(entries, ["_by", "_at", "_tie"])
    ends = laid.groupBy("_part", "_by").agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_seat"))).alias("_end"))
    earlier = Window.partitionBy("_by").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", "_by", F.last("_end", ignorenulls=True).over(earlier).alias("_found")).where("_found IS NOT NULL")
    so_far = Window.partitionBy("_part", "_by").orderBy("_seat").rowsBetween(Window.unboundedPreceding, 0)
    found = _beginning_with(laid.select("_part", "_by", "_seat", "_row", "_found"), carried)
    return found.withColumn("_latest", F.last("_found", ignorenulls=True).over(so_far)).where("_row IS NOT NULL").select(
        "_row.*", F.col("_latest").alias(name))
