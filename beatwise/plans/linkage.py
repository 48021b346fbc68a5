"""Victims filed again under another incident number, found before two sources are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.operators.linkage import link_records

PEOPLE = ["perp_age_group", "perp_sex", "perp_race", "vic_age_group", "vic_sex", "vic_race"]
FIELDS = ["occur_date", "occur_time", "place", "precinct", "location_desc", "statistical_murder_flag", *PEOPLE]
# A filing with one field changed or missing still agrees on two of date, time and place.
BLOCKS = [["occur_date", "place"], ["occur_date", "occur_time"], ["occur_time", "place"]]


def refiled_victims(register: DataFrame, export: DataFrame) -> DataFrame:
    """``register_key``, ``export_key`` and ``probability`` of incidents in two clean tables that share a victim.

    The borough isn't compared, as it follows from the precinct.
    """
    place = F.concat_ws(" ", "x_coord_cd", "y_coord_cd")
    place = F.when(F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull(), place)
    sides = [side.withColumn("place", place) for side in (register, export)]
    found = link_records(*sides, "incident_key", FIELDS, BLOCKS)
    return found.withColumnsRenamed({"left_key": "register_key", "right_key": "export_key"})
