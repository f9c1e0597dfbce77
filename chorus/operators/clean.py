"""From raw detection lines to the clean detections every rollup reads.

Order matters and is kept: public projects only -> types coerced -> conservation
category resolved -> category gate (fail closed) -> usability -> duplicates
removed. Everything is a column expression or a keyed shuffle; no row ever
passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import clean_name, spot_key, spot_key_usable, strip_ws

# Conservation categories withheld from the catalogue: extinct, critically endangered
# and endangered species (sensitive locations), plus anything unassessed or unknown
# (fail closed). Compared after upper-casing and trimming; null counts as UNKNOWN.
DROPPED_CATEGORIES = (
    "EX", "EW", "CR", "EN",
    "EXTINCT", "EXTINCT IN THE WILD", "CRITICALLY ENDANGERED", "ENDANGERED",
    "UNKNOWN", "UNASSIGNED", "NOT EVALUATED", "NE", "DD", "DATA DEFICIENT",
    "", "NONE", "NAN", "NULL",
)

# Order in which detection lines arrived; "first" always means first in this order.
ARRIVAL_ORDER = ("arrived_at", "source_file", "line_no")

# Lines equal on these (within one project, nulls equal) are one detection appended again.
DUPLICATE_KEY = ("project", "filename", "start_time", "scientific_name", "confidence")

CLEAN_COLUMNS = ("project", "source_file", "line_no", "spot_key", "spot_label", "scientific_name",
                 "common_name", "confidence", "observation_date", "hour", "filename", "start_time",
                 "end_time", "min_confidence", "category", "audio_id")

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col: Column) -> Column:
    """Date from text written exactly as yyyy-MM-dd and naming a real calendar day, else null."""
    return F.when(col.rlike(_ISO_DATE) & (F.substring(col, 1, 4) != "0000"), col.try_cast("date"))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so aggregates skip it the way the source files intend."""
    return F.when(~F.isnan(col), col)


def valid_hour(col: Column) -> Column:
    return F.when(col.between(0, 23), col)


def gate_category(category: Column) -> Column:
    """Category as the gate compares it: upper-cased and trimmed, null as UNKNOWN."""
    return F.coalesce(F.upper(strip_ws(category)), F.lit("UNKNOWN"))


def passes_gate(category: Column) -> Column:
    return ~gate_category(category).isin(*DROPPED_CATEGORIES)


def coerce_rows(detections: DataFrame) -> DataFrame:
    """Typed date, confidence and hour for every line; anything unreadable becomes null."""
    return detections.select(
        "project", "source_file", "line_no",
        parse_iso_date(F.col("date")).alias("observation_date"),
        nan_to_null(F.col("confidence")).alias("confidence"),
        valid_hour(F.col("hour")).alias("hour"),
    )


def normalise_spot(detections: DataFrame) -> DataFrame:
    """Every distinct raw spot spelling with its key and display label."""
    return (detections.select("spot").filter(F.col("spot").isNotNull()).distinct()
            .select("spot", spot_key(F.col("spot")).alias("spot_key"),
                    strip_ws(F.col("spot")).alias("spot_label")))


def clean_filename(detections: DataFrame) -> DataFrame:
    """Every distinct raw file reference with the clean file name recordings are keyed by."""
    return (detections.select("filename").filter(F.col("filename").isNotNull()).distinct()
            .select("filename", clean_name(F.col("filename")).alias("clean_name")))


def category_map(category_cache: DataFrame, public: DataFrame) -> DataFrame:
    """Each public project's species map as (project, name_key) -> upper-case category."""
    rows = (category_cache.join(public, "project", "left_semi")
            .select("project",
                    F.lower(strip_ws(F.col("scientific_name"))).alias("name_key"),
                    F.upper(strip_ws(F.col("category"))).alias("category"))
            .filter((F.col("name_key") != "") & (F.col("category") != "")))
    # Two spellings of one name in the same map: either category is acceptable; keep one.
    return rows.groupBy("project", "name_key").agg(F.max("category").alias("category"))


def typed_detections(detections: DataFrame, public: DataFrame) -> DataFrame:
    """Lines of public projects with coerced values, spot key and label."""
    return (detections.join(public, "project", "left_semi")
            .withColumn("observation_date", parse_iso_date(F.col("date")))
            .withColumn("confidence", nan_to_null(F.col("confidence")))
            .withColumn("hour", valid_hour(F.col("hour")))
            .withColumn("spot_key", spot_key(F.col("spot")))
            .withColumn("spot_label", strip_ws(F.col("spot"))))


def with_category(typed: DataFrame, cmap: DataFrame) -> DataFrame:
    """Attach the category: the line's own value when non-empty, else the project's map entry.

    The map is joined on (project, name key); Spark broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    own = strip_ws(F.col("iucn_category"))
    keyed = typed.withColumn("_name_key", F.lower(strip_ws(F.col("scientific_name"))))
    m = cmap.select("project", F.col("name_key").alias("_name_key"), F.col("category").alias("_mapped"))
    return (keyed.join(m, ["project", "_name_key"], "left")
            .withColumn("category", F.when(own != "", own).otherwise(F.col("_mapped")))
            .drop("_name_key", "_mapped"))


def resolve_category(categorised: DataFrame) -> DataFrame:
    return categorised.select("project", "source_file", "line_no", "category")


def conservation_gate(categorised: DataFrame) -> DataFrame:
    """Lines per (project, gate category) and whether that category is kept."""
    g = gate_category(F.col("category"))
    return (categorised.groupBy("project", g.alias("gate_category"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("kept", ~F.col("gate_category").isin(*DROPPED_CATEGORIES)))


def unusable_causes(df: DataFrame) -> DataFrame:
    return (df.withColumn("bad_spot", ~spot_key_usable(F.col("spot_key")))
            .withColumn("bad_date", F.col("observation_date").isNull())
            .withColumn("bad_species", F.col("scientific_name").isNull())
            .withColumn("bad_confidence", F.col("confidence").isNull()))


def usable(df: DataFrame) -> Column:
    return (spot_key_usable(F.col("spot_key")) & F.col("observation_date").isNotNull()
            & F.col("scientific_name").isNotNull() & F.col("confidence").isNotNull())


def usable_rows(categorised: DataFrame) -> DataFrame:
    """Per project: gated-in lines, usable ones, and counts of each cause of dropping."""
    gated = unusable_causes(categorised.filter(passes_gate(F.col("category"))))

    def n(c: str) -> Column:
        return F.sum(F.col(c).cast("long")).alias(c)

    return (gated.groupBy("project")
            .agg(F.count(F.lit(1)).alias("gated_in"),
                 F.sum((~(F.col("bad_spot") | F.col("bad_date") | F.col("bad_species")
                          | F.col("bad_confidence"))).cast("long")).alias("usable"),
                 n("bad_spot"), n("bad_date"), n("bad_species"), n("bad_confidence")))


def dedupe(gated_usable: DataFrame) -> DataFrame:
    """Keep the first line, in arrival order, of each duplicate key.

    The window partitions on the duplicate key, which includes the file name, so a
    hot spot or species does not concentrate rows in one task.
    """
    # Copies sharing an arrival position are ordered by their remaining values, so a
    # rerun keeps the same copy.
    rest = [c for c in gated_usable.columns if c not in DUPLICATE_KEY and c not in ARRIVAL_ORDER]
    w = Window.partitionBy(*DUPLICATE_KEY).orderBy(*ARRIVAL_ORDER, *[F.col(c).asc_nulls_first() for c in rest])
    return (gated_usable.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def clean_detections(detections: DataFrame, public: DataFrame, cmap: DataFrame) -> DataFrame:
    """Clean detections with the arrival order kept for "first row" rules downstream."""
    categorised = with_category(typed_detections(detections, public), cmap)
    kept = categorised.filter(passes_gate(F.col("category")) & usable(categorised))
    # Only what the result holds goes through the shuffle.
    needed = dict.fromkeys([*DUPLICATE_KEY, *ARRIVAL_ORDER, *CLEAN_COLUMNS, "arrived_at"])
    return dedupe(kept.select(*needed)).select(*CLEAN_COLUMNS, "arrived_at")


def ingest_detections(detections: DataFrame, public: DataFrame) -> DataFrame:
    """Typed lines of public projects with ok, or the reason why a line is unusable.

    The category gate is not applied here: this is the cleaned input stage.
    """
    typed = typed_detections(detections, public)
    reason = (F.when(~spot_key_usable(F.col("spot_key")), "spot")
              .when(F.col("observation_date").isNull(), "date")
              .when(F.col("scientific_name").isNull(), "species")
              .when(F.col("confidence").isNull(), "confidence"))
    return typed.withColumns({"ok": reason.isNull(), "reason": reason})


__all__ = [
    "DROPPED_CATEGORIES", "ARRIVAL_ORDER", "DUPLICATE_KEY", "CLEAN_COLUMNS",
    "parse_iso_date", "nan_to_null", "coerce_rows", "normalise_spot", "clean_filename",
    "category_map", "typed_detections", "with_category", "resolve_category", "conservation_gate",
    "usable_rows", "dedupe", "clean_detections", "ingest_detections", "passes_gate", "gate_category",
]
