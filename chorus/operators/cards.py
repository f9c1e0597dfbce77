"""Recordings on the memory cards of recorders, before they are uploaded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from chorus.functions.text import remove_ws, spot_key
from chorus.operators.enrich import number
from chorus.sources.wav import with_facts

#: Endings of files that analysis reads.
AUDIO = r"(?i)[.](wav|mp3|flac|ogg|m4a)\z"
CONVENTION = r"^([A-Za-z0-9][A-Za-z0-9_-]*)_([0-9]{8}_[0-9]{6})([.][A-Za-z0-9]+)\z"
STAMP = "yyyyMMdd_HHmmss"


def common_fix(fixes: DataFrame) -> DataFrame:
    """Most common (lat, lon) of each spot, never an average: (project, spot_key, spot_lat, spot_lon, conflicting).

    Of equally common ones the smallest latitude wins, then the smallest longitude.
    """
    pairs = fixes.groupBy("project", "spot_key", "lat", "lon").agg(F.count("*").alias("n"))
    best = pairs.groupBy("project", "spot_key").agg(F.min(F.struct(-F.col("n"), "lat", "lon")).alias("best"), (F.count("*") > 1).alias("conflicting"))
    return best.select("project", "spot_key", F.col("best.lat").alias("spot_lat"), F.col("best.lon").alias("spot_lon"), "conflicting")


def read_recorder_cards(card_files: DataFrame) -> DataFrame:
    """Duration, sample rate and position of each file from its own header, and the position of its spot.

    Files whose names don't end in .wav have neither duration nor rate. A position counts
    if it is two numbers on the globe and not 0 0, which recorders write without a fix.
    """
    rows = with_facts(card_files.select("card", "path", "project", spot_key(F.col("spot")).alias("spot_key"), "head"))
    parts = F.split("position", r"\s+")
    lat, lon = (F.when(F.size(parts) == 2, number(F.get(parts, F.lit(i)))) for i in (0, 1))
    fix = F.when(lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0)), F.struct(lat.alias("lat"), lon.alias("lon")))
    timed = F.lower("path").endswith(".wav") & F.col("data_bytes").isNotNull() & F.col("sample_rate").isNotNull()
    seconds = F.try_divide(F.try_divide("data_bytes", "block_align"), F.col("sample_rate"))
    rows = rows.select("card", "path", "project", "spot_key", F.when(timed, F.round(seconds, 3)).alias("duration_s"),
                       F.when(timed, F.col("sample_rate").try_cast("int")).alias("sample_rate"), fix.alias("fix")).select("*", "fix.*").drop("fix")
    spots = common_fix(rows.filter("lat is not null"))
    return (rows.join(spots, ["project", "spot_key"], "left")
            .select("card", "path", "project", "spot_key", "duration_s", "sample_rate", "lat", "lon", "spot_lat", "spot_lon",
                    F.coalesce("conflicting", F.lit(False)).alias("conflicting")))


def spots_without_fix(cards: DataFrame) -> DataFrame:
    """Spots of `read_recorder_cards` that can't be placed, with their number of files."""
    return cards.filter("spot_lat is null").groupBy("project", "spot_key").agg(F.count("*").alias("files"))


def name_card_recordings(card_files: DataFrame) -> DataFrame:
    """The name under which each recording is uploaded: SPOT_YYYYMMDD_HHMMSS and its ending.

    Names of that form stay. Others are made from the spot and the time of the file; if a name is taken in the
    project, the next free second is. Names that stay come first, then files in the order of card and path.
    """
    name = F.element_at(F.split("path", "/"), -1)
    keeps = name.rlike(CONVENTION)
    part = lambda i: F.regexp_extract(name, CONVENTION, i)
    second = lambda time: F.unix_seconds(time.cast("timestamp"))
    kept_at = F.try_to_timestamp(part(2), F.lit(STAMP))
    files = (card_files.filter((F.col("length") > 0) & F.col("path").rlike(AUDIO))
             .select("card", "path", "project", name.alias("name"), (~keeps).alias("renamed"),
                     F.when(keeps, part(1)).otherwise(remove_ws(F.col("spot"))).alias("stem"),
                     F.when(keeps, part(3)).otherwise(F.lower(F.concat(F.lit("."), F.element_at(F.split(name, "[.]"), -1)))).alias("suffix"),
                     F.when(keeps, second(kept_at)).otherwise(second(F.date_trunc("second", "modification_time"))).alias("second")))
    made = _next_free(files.filter("renamed or second is not null"))
    fresh = F.concat("stem", F.lit("_"), F.date_format(F.timestamp_seconds("slot"), STAMP), "suffix")
    return (made.filter("renamed").select("card", "path", "project", fresh.alias("target_name"), "renamed")
            .unionByName(files.filter("not renamed").select("card", "path", "project", F.col("name").alias("target_name"), "renamed")))


def _next_free(files: DataFrame) -> DataFrame:
    """`files` with `slot`: the second that each renamed one gets.

    Only names with the same stem and suffix can meet. Sorted by time, they fall into runs of seconds without a gap;
    what is in one run can't move into the next, so runs are settled on their own. The set of seconds a run takes
    does not depend on the order in it: with i names before a name, the run reaches at least i seconds past any of their times.
    """
    names = ["project", "stem", "suffix"]
    taken = files.filter("not renamed").select(*names, "second").distinct().withColumn("renamed", F.lit(False))
    rows = files.filter("renamed").unionByName(taken, allowMissingColumns=True)
    by_time = Window.partitionBy(*names).orderBy("second", "card", "path")
    rows = rows.withColumn("_i", F.row_number().over(by_time)).withColumn("_reach", F.col("second") - F.col("_i"))
    before = F.max("_reach").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_starts", F.coalesce(F.col("_reach") > before, F.lit(True)))
    rows = rows.withColumn("run", F.count_if("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, following = None, {}  # second -> one that may be free, for taken seconds
        for batch in batches:
            slots = []
            for *key, second in zip(*(batch.column(c).to_pylist() for c in (*names, "run", "second"))):
                if key != run:
                    run, following = key, {}
                free = second
                while free in following:
                    free = following[free]
                while second in following:  # shorten the way for the next one
                    following[second], second = free + 1, following[second]
                following[free] = free + 1
                slots.append(free)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slots, pa.int64())], [*batch.schema.names, "slot"])

    rows = rows.select(*names, "run", "renamed", "card", "path", "second")
    return (rows.repartition(*names, "run").sortWithinPartitions(*names, "run", "renamed", "card", "path")
            .mapInArrow(settle, T.StructType([*rows.schema.fields, T.StructField("slot", T.LongType())])))


def recorder_outages(audio_files: DataFrame, named: DataFrame, public: DataFrame, until: Column) -> DataFrame:
    """Every stretch of days without audio at a spot, from its first recording day to the day before ``until``.

    ``named`` has the dates in the files' names (see ``parse_recording_name``); empty files and other kinds don't count.
    """
    key = ["project", "spot_dir", "filename"]
    audible = audio_files.join(public, "project", "left_semi").filter((F.col("length") > 0) & F.col("filename").rlike(AUDIO))
    days = (named.join(audible.select(*key).distinct(), key, "left_semi").filter(F.col("recorded_date") < until)
            .select("project", spot_key(F.col("spot_dir")).alias("spot_key"), F.col("recorded_date").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("project", "spot_key").orderBy("day"))
    return (days.withColumn("next", F.coalesce(following, until)).filter(F.date_diff("next", "day") > 1)
            .select("project", "spot_key", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"),
                    (F.date_diff("next", "day") - 1).alias("days"), (F.col("next") == until).alias("ongoing")))


