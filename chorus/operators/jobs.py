"""Analysis jobs: processing order, status facts, covered spots, inputs, shares and outputs.

A job is one row of the manifest table with its task list, shares, inputs and
output listing held in arrays. Per-job facts are computed with higher-order
array functions inside one row, so they need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import basename, spot_key, strip_ws

JOB = ["project", "script", "job_id"]

# Task statuses (compared after lower-casing and trimming).
FAILED_STATUSES = ("failed", "error")
DONE_STATUSES = ("completed", "success", "succeeded", "done")

# Folders of a project that hold no jobs, besides hidden ones and its spots.
OTHER_FOLDERS = ("dataset", "__pycache__")


def public_jobs(job_manifests: DataFrame, public: DataFrame) -> DataFrame:
    """Job rows of public projects; rows equal on (project, script, job_id) are copies."""
    return job_manifests.join(public, "project", "left_semi").dropDuplicates(JOB)


def job_manifest(job_manifests: DataFrame, public: DataFrame, audio_files: DataFrame) -> DataFrame:
    """Jobs of public projects in processing order (oldest job folder first).

    Hidden folders, OTHER_FOLDERS and the project's spot folders are not scripts. Names are
    compared as they are: a spot folder 'BIRDNET' does not hide the script 'birdnet'.
    """
    spot_dirs = audio_files.select("project", F.col("spot_dir").alias("script"))
    jobs = (public_jobs(job_manifests, public)
            .filter(~F.col("script").startswith(".") & ~F.col("script").isin(*OTHER_FOLDERS))
            .join(spot_dirs, ["project", "script"], "left_anti"))
    w = Window.partitionBy("project").orderBy("dir_mtime", "script", "job_id")
    return jobs.select(*JOB, F.row_number().over(w).alias("job_order"))


def ordered_jobs(job_manifests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Full job rows of the manifest with their job_order."""
    return job_manifests.dropDuplicates(JOB).join(manifest, JOB)


def _status(tasks: Column) -> Column:
    def norm(t: Column) -> Column:
        return F.lower(strip_ws(t["status"]))

    failed = F.coalesce(F.exists(tasks, lambda t: norm(t).isin(*FAILED_STATUSES)), F.lit(False))
    done = F.coalesce(F.forall(tasks, lambda t: norm(t).isin(*DONE_STATUSES)), F.lit(False))
    return (F.when(tasks.isNull() | (F.size(tasks) == 0), "completed")
            .when(failed, "failed").when(done, "completed").otherwise("running"))


def parse_timestamp(text: Column) -> Column:
    """ISO-8601 text (a trailing Z means UTC) as a timestamp; anything without a full date is null."""
    bare = strip_ws(text)
    return F.when(bare.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(bare))


def _merged_params(tasks: Column) -> Column:
    """Task parameters merged in task order, later entries winning, as sorted 'key=value'."""
    flat = F.flatten(F.transform(F.coalesce(tasks, F.array()), lambda t: F.coalesce(t["params"], F.array())))
    indexed = F.filter(F.transform(flat, lambda p, i: F.struct(p["key"].alias("key"), p["value"].alias("value"),
                                                               i.alias("i"))),
                       lambda e: e["key"].isNotNull())
    last = F.filter(indexed, lambda e: ~F.exists(indexed, lambda o: (o["key"] == e["key"]) & (o["i"] > e["i"])))
    return F.transform(F.array_sort(F.transform(last, lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v")))),
                       lambda e: F.concat(e["k"], F.lit("="), F.coalesce(e["v"], F.lit(""))))


def job_facts(jobs: DataFrame) -> DataFrame:
    """One status, start, finish and merged parameter list per job."""
    tasks = F.col("tasks")

    def given(field: str) -> Column:
        # Times that are missing or blank do not take part in earliest / latest.
        return F.filter(F.transform(tasks, lambda t: t[field]), lambda v: v.isNotNull() & (v != ""))

    started_text = F.coalesce(F.array_min(given("started_at")), F.col("created_at"))
    finished_text = F.array_max(given("finished_at"))
    return jobs.select(*JOB, _status(tasks).alias("status"),
                       parse_timestamp(started_text).alias("started_at"),
                       parse_timestamp(finished_text).alias("finished_at"),
                       _merged_params(tasks).alias("params"))


def job_spot_keys(job_manifests: DataFrame, public: DataFrame) -> DataFrame:
    """Spot keys each job covered: its spot list when non-empty, else its input recordings' spots."""
    listed = F.col("spots")
    from_inputs = F.transform(F.coalesce(F.col("audio_spots"), F.array()), lambda a: a["spot"])
    source = F.when(F.size(F.coalesce(listed, F.array())) > 0, listed).otherwise(from_inputs)
    return (public_jobs(job_manifests, public)
            .select(*JOB, F.explode(source).alias("_spot"))
            .select(*JOB, spot_key(F.col("_spot")).alias("spot_key"))
            .filter(F.col("spot_key").isNotNull() & (F.col("spot_key") != ""))
            .distinct())


def job_inputs_label(job_manifests: DataFrame, public: DataFrame) -> DataFrame:
    """A short label of the inputs a job consumed: 'aggregate.csv + N recording(s)'."""
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("audio_spots"), F.array()), lambda a: a["filename"]),
        lambda f: f.isNotNull())))
    n = F.size(names).cast("long")
    label = F.when(n > 0, F.concat(F.lit("aggregate.csv + "), n.cast("string"), F.lit(" recording(s)"))) \
        .otherwise(F.lit("aggregate.csv"))
    return (public_jobs(job_manifests, public)
            .select(*JOB, n.alias("recording_count"), label.alias("input_label"), names.alias("input_files")))


def primary_share(jobs: DataFrame) -> DataFrame:
    """The share a job links to: the one of the job's own step, else the first with a hash."""
    with_hash = F.filter(F.coalesce(F.col("shares"), F.array()),
                         lambda s: s["hash"].isNotNull() & (strip_ws(s["hash"]) != ""))
    own = F.filter(with_hash, lambda s: s["step"] == F.col("script"))
    chosen = F.coalesce(F.try_element_at(own, F.lit(1)), F.try_element_at(with_hash, F.lit(1)))
    return (jobs.select(*JOB, chosen.alias("_s")).filter(F.col("_s").isNotNull())
            .select(*JOB, "_s.step", "_s.hash", "_s.path", "_s.expire", "_s.has_password"))


def exposed_shares(job_manifests: DataFrame, public: DataFrame, listed: DataFrame, now: int) -> DataFrame:
    """Live download links of jobs that the public catalogue does not list, with the reason.

    A link is live when it has a hash and no expiry before ``now`` (epoch seconds; 0 and null never expire).
    """
    shares = (job_manifests.select(*JOB, F.explode("shares").alias("s"))
              .select(*JOB, "s.step", "s.hash", "s.path", "s.expire", "s.has_password").distinct()
              .filter((strip_ws(F.col("hash")) != "") & (F.coalesce("expire", F.lit(0)).isin(0) | (F.col("expire") > now))))
    return (shares.join(listed, JOB, "left_anti")
            .join(public.select("project", F.lit("not_listed").alias("_public")), "project", "left")
            .withColumn("reason", F.coalesce("_public", F.lit("not_public"))).drop("_public"))


def share_url(jobs: DataFrame, shares: DataFrame, base_url: str | None, now: int) -> DataFrame:
    """Public link of each job's primary share, or null when absent, expired at ``now`` or no base."""
    base = (base_url or "").strip()
    joined = jobs.select(*JOB).join(shares, JOB, "left")
    expired = (F.col("expire") != 0) & (F.col("expire") <= F.lit(now))
    url = (F.when(F.lit(base == "") | F.col("hash").isNull() | F.coalesce(expired, F.lit(False)), None)
           .otherwise(F.concat(F.lit(base.rstrip("/") + "/share/"), F.col("hash"))))
    return joined.select(*JOB, url.cast("string").alias("url"))


def primary_output(jobs: DataFrame) -> DataFrame:
    """The one result file worth showing for a job."""
    names = F.filter(F.transform(F.coalesce(F.col("result_files"), F.array()), lambda f: basename(f["path"])),
                     lambda n: n.isNotNull())
    low = F.lower
    keep = F.filter(names, lambda n: ~n.endswith(".stac.json") & ~low(n).endswith(".log")
                    & ~low(n).endswith(".err") & ~n.startswith("_"))
    cands = F.when(F.size(keep) > 0, keep).otherwise(names)
    csvs = F.filter(cands, lambda n: low(n).endswith(".csv"))
    non_images = F.filter(cands, lambda n: ~(low(n).endswith(".png") | low(n).endswith(".jpg")
                                            | low(n).endswith(".jpeg") | low(n).endswith(".svg")))
    tier = F.when(F.size(csvs) > 0, csvs).when(F.size(non_images) > 0, non_images).otherwise(cands)
    ranked = F.array_sort(F.transform(tier, lambda n: F.struct(F.length(n).alias("len"), n.alias("name"))))
    return (jobs.filter(F.size(names) > 0)
            .select(*JOB, F.try_element_at(ranked, F.lit(1))["name"].alias("primary_name")))


def job_spots(spot_keys: DataFrame, jobs: DataFrame, placed: DataFrame, facts: DataFrame,
              outputs: DataFrame, urls: DataFrame) -> DataFrame:
    """Each job once for every placed spot of its project it covered."""
    pairs = spot_keys.join(placed.select("project", "spot_key"), ["project", "spot_key"], "left_semi")
    per_job = Window.partitionBy(*JOB)
    n = F.count(F.lit(1)).over(per_job)
    return (pairs.withColumn("row_id", F.when(n == 1, F.col("job_id"))
                             .otherwise(F.concat(F.col("job_id"), F.lit("#"), F.col("spot_key"))))
            .join(facts.select(*JOB, "status", "started_at", "finished_at"), JOB, "left")
            .join(outputs, JOB, "left")
            .join(urls, JOB, "left")
            .select(*JOB, "spot_key", "row_id", "status", "started_at", "finished_at", "primary_name", "url"))


def with_provenance(listed: DataFrame, jobs: DataFrame, facts: DataFrame, inputs: DataFrame) -> DataFrame:
    """The jobs of `job_spots` with what went in and what came out.

    spots: all spots the job is listed at. outputs: names of its result files, in the order of their
    folders. Lists are empty rather than null. Inputs are named, never linked.
    """
    spots = listed.groupBy(*JOB).agg(F.array_sort(F.collect_set("spot_key")).alias("spots"))
    paths = F.filter(F.transform("result_files", lambda f: f["path"]), lambda path: path.isNotNull())
    folders = F.array_sort(F.transform(paths, lambda path: F.split(path, "/")))
    outputs = jobs.select(*JOB, "start_date", "end_date",
                          F.transform(folders, lambda parts: F.element_at(parts, -1)).alias("outputs"))
    lists = {c: F.coalesce(c, F.array().cast("array<string>")) for c in ("params", "input_files", "outputs")}
    return (listed.join(spots, JOB).join(facts.select(*JOB, "params"), JOB, "left")
            .join(inputs.drop("recording_count"), JOB, "left").join(outputs, JOB, "left").withColumns(lists))


def spot_jobs(placed: DataFrame, js: DataFrame) -> DataFrame:
    """Each placed spot's jobs, most recently started first (unknown start first)."""
    w = Window.partitionBy("project", "spot_key").orderBy(F.desc_nulls_first("started_at"), "job_id", "script")
    return (js.join(placed.select("project", "spot_key"), ["project", "spot_key"], "left_semi")
            .select("project", "spot_key", "script", "job_id", "status", "started_at",
                    F.row_number().over(w).alias("position")))



# Output folder of a job's results, relative to the job folder: detection jobs write into
# their working folder, every other analysis into its results folder.
DETECTION_SCRIPT = "birdnet"


def job_outputs(jobs: DataFrame) -> DataFrame:
    """Each job's output folder and the files listed under it, sorted by path."""
    out_dir = F.when(F.col("script") == DETECTION_SCRIPT, F.lit("work/")).otherwise(F.lit("results/"))
    under = F.filter(F.coalesce(F.col("result_files"), F.array()),
                     lambda f: f["path"].isNotNull() & f["path"].startswith(out_dir))
    ordered = F.array_sort(F.transform(under, lambda f: F.struct(f["path"].alias("path"),
                                                                  f["length"].alias("length"))))
    return jobs.select(*JOB, out_dir.alias("output_dir"),
                       F.transform(ordered, lambda f: f["path"]).alias("outputs"),
                       F.size(ordered).cast("long").alias("output_count"),
                       F.aggregate(ordered, F.lit(0).cast("long"),
                                   lambda acc, f: acc + F.coalesce(f["length"], F.lit(0))).alias("output_bytes"))
