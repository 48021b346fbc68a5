"""Incidents close to each other: those that follow another one, and small areas with unusually many.

For incidents that follow another one within a few days, the city is cut into cells twice as wide as the
distance and time into periods as long as the delay.  An earlier point is copied only to the cells and
periods that it can reach, mostly eight, and each later point looks into its own.  Rows at one place and day are merged first: their lowest
and highest incident number tell whether another incident happened there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.sources.store import materialize, stored

CELL = ["cell_x", "cell_y"]
POINT = ["occur_date", "x_coord_cd", "y_coord_cd"]


def in_reach(points: DataFrame, max_feet: float, max_days: int) -> DataFrame:
    """``points`` copied to each ``cell_x``, ``cell_y`` and ``period`` in which a point may follow them."""
    # A little more than the distance, so that rounding loses no point at a border.
    width, reach = 2 * max_feet, 1.001 * max_feet

    def touched(value: Column, first: float, last: float, size: float) -> Column:
        return F.explode(F.sequence(F.floor((value + first) / size), F.floor((value + last) / size)))

    return (
        points.withColumn("cell_x", touched(F.col("x_coord_cd"), -reach, reach, width))
        .withColumn("cell_y", touched(F.col("y_coord_cd"), -reach, reach, width))
        .withColumn("period", touched(F.unix_date("occur_date"), 1, max_days, max_days))
    )


def near_repeats(clean: DataFrame, max_feet: float = 1000.0, max_days: int = 14) -> DataFrame:
    """``incident_key`` and ``days_since_previous`` of incidents that follow another one.

    An incident follows a different one dated 1 to ``max_days`` days earlier
    if any two of their points are at most ``max_feet`` apart.  Rows without a
    date or coordinates are left out; copies change nothing.
    """
    rows = stored(clean.select("incident_key", *POINT).dropna().distinct(), "near_repeats")
    points = rows.groupBy(*POINT).agg(F.min("incident_key").alias("lowest"), F.max("incident_key").alias("highest"))
    later = rows.withColumns(
        {
            "cell_x": F.floor(F.col("x_coord_cd") / (2 * max_feet)),
            "cell_y": F.floor(F.col("y_coord_cd") / (2 * max_feet)),
            "period": F.floor(F.unix_date("occur_date") / max_days),
        }
    )
    # The copies are many more than Spark expects, too many to broadcast.
    earlier = in_reach(points, max_feet, max_days).hint("merge")
    a, b = later.alias("a"), earlier.alias("b")
    days = F.date_diff("a.occur_date", "b.occur_date")
    pairs = a.join(
        b,
        (F.col("a.cell_x") == F.col("b.cell_x"))
        & (F.col("a.cell_y") == F.col("b.cell_y"))
        & (F.col("a.period") == F.col("b.period"))
        & days.between(1, max_days)
        & F.expr(
            "pow(a.x_coord_cd - b.x_coord_cd, 2) + pow(a.y_coord_cd - b.y_coord_cd, 2)"
            f" <= pow({float(max_feet)!r}D, 2)"
        )
        & ((F.col("lowest") != F.col("incident_key")) | (F.col("highest") != F.col("incident_key"))),
    )
    return pairs.groupBy("incident_key").agg(F.min(days).cast("int").alias("days_since_previous"))


def hotspot_cells(clean: DataFrame, first_year: int, last_year: int, feet: float = 1000.0, least_z: float = 2.576) -> DataFrame:
    """Square cells that have, with their neighbours, more rows of the period than chance would bring.

    The score compares a cell and its up to eight neighbours with the mean of
    all cells that have a row of any year (Getis-Ord).  Returns ``cell_x``,
    ``cell_y``, ``victims``, ``nearby_victims`` and ``z_score``, at least ``least_z``.
    """
    placed = clean.where("occur_date IS NOT NULL").select(
        *[F.floor(F.col(c) / feet).alias(cell) for cell, c in zip(CELL, ["x_coord_cd", "y_coord_cd"])],
        F.year("occur_date").between(first_year, last_year).alias("counted"),
        (F.abs("x_coord_cd") < float("inf")).alias("x_known"),
        (F.abs("y_coord_cd") < float("inf")).alias("y_known"),
    )
    cells = materialize(placed.where("x_known AND y_known").groupBy(*CELL).agg(F.count_if("counted").alias("victims")))
    # Each cell adds to itself and its neighbours; sums for places without a cell are left out.
    around = cells.select("victims", *[F.col(c).alias(f"from_{c}") for c in CELL])
    for c in CELL:
        around = around.withColumn(c, F.explode(F.sequence(F.col(f"from_{c}") - 1, F.col(f"from_{c}") + 1)))
    own = (F.col("cell_x") == F.col("from_cell_x")) & (F.col("cell_y") == F.col("from_cell_y"))
    sums = around.groupBy(*CELL).agg(
        F.max(F.when(own, F.col("victims"))).alias("victims"),
        F.sum("victims").alias("nearby_victims"),
        F.count(F.lit(1)).cast("double").alias("w"),
    )
    whole = cells.agg(
        F.struct(F.count(F.lit(1)).cast("double").alias("n"), F.avg("victims").alias("m"), F.stddev_pop("victims").alias("s"))
    ).scalar()
    n, w = whole["n"], F.col("w")
    spread = whole["s"] * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0)))
    z = (F.col("nearby_victims") - w * whole["m"]) / F.nullif(spread, F.lit(0.0))
    scored = sums.where("victims IS NOT NULL").withColumn("z_score", z)
    return scored.where(F.round("z_score", 6) >= least_z).drop("w")
