"""How the daily activity of species goes with the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import spot_key
from chorus.operators.rollups import SPOT, SPOT_SPECIES

DAY = [*SPOT, "observation_date"]
#: Fewer days than this give no correlation.
FEWEST_DAYS = 3


def _measures() -> dict[str, Column]:
    seconds = F.expr("extract(SECOND FROM sunrise_at)").cast("double")
    return {"rainfall": F.col("rainfall_mm"), "temperature": F.col("temperature_mean_c"), "humidity": F.col("humidity_mean"),
            "sunrise": F.hour("sunrise_at") * 3600 + F.minute("sunrise_at") * 60 + seconds}


def weather_correlations(rollup: DataFrame, placed: DataFrame, daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of each species' daily count at a placed spot with the day's weather.

    The days of a spot are those with detections of any species and a weather record; a species that
    was not heard on such a day counts 0. A day with several records has their mean, repeated
    records counting once. A correlation is null with fewer than FEWEST_DAYS days of known weather, or when
    the counts or the weather never change.

    Days without the species are never made into rows: they add nothing to the sums over counts, and the
    sums over the weather alone are the same for all species of a spot.
    """
    names = list(_measures())
    finite = {m: F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c) for m, c in _measures().items()}
    # Rounding takes away what the order of a sum leaves in its last digits.
    records = (weather.distinct().withColumn("spot_key", spot_key(F.col("spot")))
               .groupBy(*DAY).agg(*(F.round(F.avg(c), 9).alias(m) for m, c in finite.items())))
    days = daily.select(*DAY).distinct().join(records, DAY)
    spot = Window.partitionBy(*SPOT)
    centred = days.withColumns({f"{m}_off": F.col(m) - F.avg(m).over(spot) for m in names})
    per_spot = centred.groupBy(*SPOT).agg(F.count("*").alias("days"), *(c for m in names for c in (
        F.count(m).alias(f"{m}_n"), (F.min(m) < F.max(m)).alias(f"{m}_varies"),
        F.sum(F.col(f"{m}_off") ** 2).alias(f"{m}_xx"))))

    def sums(m: str) -> list[Column]:
        count = F.when(F.col(m).isNotNull(), F.col("detection_count").cast("double"))
        return [F.count(count).alias(f"{m}_heard"), (F.min(count) < F.max(count)).alias(f"{m}_differs"),
                F.sum(count).alias(f"{m}_y"), F.sum(count ** 2).alias(f"{m}_yy"),
                F.sum(F.col(f"{m}_off") * count).alias(f"{m}_xy")]

    per_species = daily.join(centred, DAY).groupBy(*SPOT_SPECIES).agg(*(c for m in names for c in sums(m)))

    def correlation(m: str) -> Column:
        n, heard, differs, varies, y, yy, xy, xx = (
            F.col(f"{m}_{part}") for part in ("n", "heard", "differs", "varies", "y", "yy", "xy", "xx"))
        known = (n >= FEWEST_DAYS) & varies & (heard > 0) & (differs | (heard < n))
        r = F.try_divide(xy, F.sqrt(xx * (yy - F.try_divide(y ** 2, n))))
        return F.when(known, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)), 4)).alias(f"{m}_correlation")

    return (rollup.select(*SPOT_SPECIES).join(placed, list(SPOT), "left_semi")
            .join(per_spot, list(SPOT), "left").join(per_species, list(SPOT_SPECIES), "left")
            .select(*SPOT_SPECIES, F.coalesce("days", F.lit(0)).cast("long").alias("days"), *map(correlation, names)))
