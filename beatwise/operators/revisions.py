"""Revisions of incidents: deduplication, validity, per-incident effects and the merge.

Revisions are delivered with copies (equal ``revision_id``), late arrivals
and dirty change types.  Per incident, revisions apply in ``recorded_at``
then ``revision_id`` order: a valid DELETE removes the incident; otherwise
each field takes the last non-null new value.  Effects are one aggregate per
incident, and the merge is one keyed join of the clean table with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import calendar_columns, month_start, parse_hms, parse_mdy, utc_month
from beatwise.functions.text import clean_category, clean_typed, parse_flag
from beatwise.operators.cleaning import CALENDAR_COLUMNS, CLEAN_COLUMNS, CLEAN_SCHEMA

VALID_CHANGE_TYPES = ["UPDATE", "RESTATE", "DELETE"]
FIELD_CHANGES = ["UPDATE", "RESTATE"]

# Revision field -> (clean column it replaces, how its text is cleaned).
REVISED_FIELDS = {
    "new_precinct": "precinct",
    "new_boro": "boro",
    "new_occur_date": "occur_date",
    "new_occur_time": "occur_time",
    "new_murder_flag": "statistical_murder_flag",
    "new_location_desc": "location_desc",
}


def change_type(c: Column | str = "change_type") -> Column:
    """Change type trimmed and upper-cased (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def is_valid(c: Column | str = "change_type") -> Column:
    """True for UPDATE, RESTATE or DELETE after trimming, ignoring case; false otherwise, also for NULL."""
    return F.coalesce(change_type(c).isin(*VALID_CHANGE_TYPES), F.lit(False))


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per ``revision_id``: repeated deliveries of a revision are identical copies."""
    return revisions.dropDuplicates(["revision_id"])


def delay_hours(received: str = "received_at", recorded: str = "recorded_at") -> Column:
    """Hours, fractional, from recording at the source to arrival here."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(recorded))) / 3.6e9


def _clean_new_value(field: str, value: str) -> Column:
    target = REVISED_FIELDS[field]
    if target == "precinct":
        return clean_typed(value, "int", "string")
    if target == "occur_date":
        return parse_mdy(value)
    if target == "occur_time":
        return parse_hms(value)
    if target == "statistical_murder_flag":
        return parse_flag(value)
    return clean_category(value)


def incident_effects(revisions: DataFrame) -> DataFrame:
    """Per revised incident: ``deleted`` and, for each field, whether it changes and its clean new value.

    Deliveries are deduplicated first; only valid change types count.  The
    last non-null value of a field is the one with the greatest
    (``recorded_at``, ``revision_id``) among field-changing revisions.
    """
    valid = distinct_revisions(revisions).where(is_valid())
    order = F.struct("recorded_at", "revision_id")
    changes_fields = change_type().isin(*FIELD_CHANGES)
    aggs = [F.max(change_type() == "DELETE").alias("deleted")]
    for field in REVISED_FIELDS:
        winner = F.max_by(
            F.col(field).cast("string"), F.when(changes_fields & F.col(field).isNotNull(), order)
        )
        aggs.append(winner.alias(field))
    effects = valid.groupBy("incident_key").agg(*aggs)
    return effects.select(
        "incident_key",
        "deleted",
        *[
            F.struct(
                F.col(field).isNotNull().alias("set"),
                _clean_new_value(field, field).cast(CLEAN_SCHEMA[REVISED_FIELDS[field]].dataType).alias("value"),
            ).alias(field)
            for field in REVISED_FIELDS
        ],
    )


def revised_rows(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every clean row with its incident's revisions merged and a ``deleted`` flag; other columns pass through.

    Revised fields are replaced and calendar columns recomputed from the
    (possibly new) date and time.  Rows of deleted incidents stay, flagged,
    so a caller can compare each row before and after in one pass.
    """
    return with_effects(clean.join(incident_effects(revisions), "incident_key", "left"))


def with_effects(joined: DataFrame) -> DataFrame:
    """Clean rows that have the columns of :func:`incident_effects` beside their own, with these effects merged."""
    replaced = {}
    for field, target in REVISED_FIELDS.items():
        replaced[target] = F.when(F.col(f"{field}.set"), F.col(f"{field}.value")).otherwise(F.col(target))
    merged = joined.withColumns(replaced).withColumn("deleted", F.coalesce(F.col("deleted"), F.lit(False)))
    calendar = calendar_columns("occur_date", "occur_time")
    merged = merged.withColumns(
        {c: calendar[c].cast(CLEAN_SCHEMA[c].dataType) for c in CALENDAR_COLUMNS}
    )
    return merged.drop(*REVISED_FIELDS)


def apply_revisions(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """The clean table with revisions merged: deleted incidents removed, revised fields replaced.

    Rows of unrevised incidents, copies included, pass unchanged.  Calendar
    columns are recomputed from the (possibly new) date and time.  Applying
    the same revisions again gives the same table.
    """
    return revised_rows(clean, revisions).where(~F.col("deleted")).select(*CLEAN_COLUMNS)


def orphan_revisions(revisions: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Revisions a merge cannot apply, one row per revision and reason.

    ``unknown_incident``: the key is in ``known_keys`` (one column
    ``incident_key``) nowhere.  ``bad_change_type``: NULL or not a valid type.
    """
    distinct = distinct_revisions(revisions)
    known = known_keys.select("incident_key").distinct().withColumn("_known", F.lit(True))
    marked = distinct.join(known, "incident_key", "left")
    reasons = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_incident")),
        F.when(~is_valid(), F.lit("bad_change_type")),
    )
    return marked.select(
        "revision_id",
        "incident_key",
        "change_type",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        "received_at",
    )


def revision_history(revisions: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Per incident in the revisions: counts, recorded span, deletion and whether the incident is known."""
    distinct = distinct_revisions(revisions)
    per_incident = distinct.groupBy("incident_key").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(is_valid()).cast("long").alias("valid_revisions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.coalesce(F.max(is_valid() & (change_type() == "DELETE")), F.lit(False)).alias("deleted"),
    )
    known = known_keys.select("incident_key").distinct().withColumn("_known", F.lit(True))
    return per_incident.join(known, "incident_key", "left").select(
        "incident_key",
        "revisions",
        "valid_revisions",
        "first_recorded_at",
        "last_recorded_at",
        "deleted",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def count_timeline(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """How revisions changed each month's row count: ``month_date``, ``received_month``, ``before`` and ``after``.

    A row says that ``month_date`` had ``before`` rows when ``received_month``
    (UTC) began and ``after`` when it ended, had only the revisions received by
    then been applied.  Months without a change have no row.

    Instead of merging the table anew for every month, each revised incident's
    state (deleted, moved to another month) is carried along its months of
    arrival, and only the differences between states are counted.
    """
    moves = change_type().isin(*FIELD_CHANGES) & F.col("new_occur_date").isNotNull()
    arrived = revisions.where(is_valid()).groupBy("incident_key", utc_month(F.col("received_at")).alias("received_month")).agg(
        F.max(change_type() == "DELETE").alias("deleted"),
        F.max(F.when(moves, F.struct("recorded_at", "revision_id", "new_occur_date"))).alias("moved"),
    )
    so_far = Window.partitionBy("incident_key").orderBy("received_month")
    known = arrived.select(
        "incident_key",
        "received_month",
        F.max("deleted").over(so_far).alias("deleted"),
        F.max("moved").over(so_far)["new_occur_date"].alias("new_occur_date"),
    )
    state = F.struct("deleted", F.col("new_occur_date").isNotNull().alias("moved"), month_start(parse_mdy("new_occur_date")).alias("month"))
    states = known.select("incident_key", "received_month", state.alias("new"))
    changes = states.withColumn("old", F.lag("new").over(so_far)).where(~F.col("new").eqNullSafe(F.col("old")))

    def month_in(side: str) -> Column:
        moved = F.when(F.col(f"{side}.moved"), F.col(f"{side}.month")).otherwise(F.col("own_month"))
        return F.when(~F.coalesce(F.col(f"{side}.deleted"), F.lit(False)), moved)

    rows = clean.groupBy("incident_key", month_start(F.col("occur_date")).alias("own_month")).agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(
        F.struct(month_in("old").alias("month_date"), (-F.col("n")).alias("change")),
        F.struct(month_in("new").alias("month_date"), F.col("n").alias("change")),
    )
    changed = (
        rows.join(changes, "incident_key")
        .select("received_month", F.inline(sides))
        .where("month_date IS NOT NULL")
        .groupBy("month_date", "received_month")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    first = clean.where("occur_date IS NOT NULL").groupBy(month_start(F.col("occur_date")).alias("month_date")).agg(F.count(F.lit(1)).alias("first"))
    order = Window.partitionBy("month_date").orderBy("received_month")
    after = F.coalesce("first", F.lit(0)) + F.sum("change").over(order)
    return changed.join(first, "month_date", "left").select(
        "month_date", "received_month", (after - F.col("change")).alias("before"), after.alias("after")
    )
