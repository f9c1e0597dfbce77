"""Publishing the catalogue: whole projects at a time, by any number of passes at once, with pruning and dry runs.

A pass writes every table of the projects it indexes into a run folder of its own,
then commits them (see :mod:`chorus.plans.commits`). Readers only follow the commit log, so a
project's tables change all together or not at all, a project is always replaced (never
incremented), an empty recompute really empties it, and pruning a project is dropping it
from the state. Projects a pass does not touch keep their files byte for byte.
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.functions.text import is_safe_project_name
from chorus.operators import audits, projects
from chorus.operators.species import dictionary, project_names, remember_names
from chorus.plans import commits
from chorus.plans.catalogue import Catalogue
from chorus.plans.commits import run_dir
from chorus.sources import storage
from chorus.sources.tables import RawTables
from chorus.session import scratch_path

# Catalogue tables written per project, with the key that identifies a row.
TABLE_KEYS: dict[str, list[str]] = {
    "spots": ["project", "spot_key"],
    "spot_summaries": ["project", "spot_key"],
    "spot_species": ["project", "spot_key", "scientific_name"],
    "daily": ["project", "spot_key", "scientific_name", "observation_date"],
    "recordings": ["project", "spot_key", "filename"],
    "occurrences": ["project", "source_file", "line_no"],
    "jobs": ["project", "script", "job_id", "spot_key"],
    "migration": ["project", "spot_key", "scientific_name"],
    "indices": ["project", "spot_key", "index_name"],
    "snippets": ["project", "spot_key", "scientific_name"],
    "warnings": ["project", "spot_key", "code"],
}
# Table writes of one pass submitted side by side.
WRITE_THREADS = 4

# Tables reported by a pass and a dry run.
REPORTED_TABLES = ("spots", "spot_species", "daily", "recordings", "occurrences", "jobs")

COUNTS_SCHEMA = T.StructType([T.StructField("project", T.StringType())] +
                             [T.StructField(c, T.LongType()) for c in
                              ("spots", "species", "spot_species", "daily", "recordings", "occurrences", "jobs")])


class UnsafeProjectError(ValueError):
    """A project name fails the safe-name rule; nothing is written."""


# ------------------------------------------------------------------ published tables
def published_table(spark: SparkSession, out: str, table: str, state: dict | None = None) -> DataFrame | None:
    """The published rows of ``table`` across projects (None if empty).

    Several tables that must agree are read from one ``state`` (:func:`commits.state`).
    """
    state = state or commits.state(out)
    by_run: dict[str, list[str]] = {}
    for project, run in sorted(state.get(table, state["projects"]).items()):
        by_run.setdefault(run, []).append(project)
    frames = []
    # One read per run, so the plan grows with the number of runs, not of projects.
    for run, wanted in sorted(by_run.items()):
        base = os.path.join(run_dir(out, run), table)
        there = set(storage.partition_values(base, "project"))
        paths = [os.path.join(base, f"project={project}") for project in wanted if project in there]
        if paths:
            # Folder names are text: left to itself, Spark would read project 007 as the number 7.
            fields = spark.read.parquet(paths[0]).schema.fields
            schema = T.StructType([*fields, T.StructField("project", T.StringType())])
            frames.append(spark.read.schema(schema).option("basePath", base).parquet(*paths))
    if not frames:
        return None
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f, allowMissingColumns=True)
    return df


def published_species(spark: SparkSession, out: str) -> DataFrame | None:
    """The species dictionary; it keeps the names of projects that left the catalogue."""
    names = published_table(spark, out, "species")
    return None if names is None else dictionary(names)


# ------------------------------------------------------------------ pass contents
def catalogue_tables(cat: Catalogue) -> dict[str, DataFrame]:
    """Every per-project catalogue table of a pass.

    Summaries cover every rolled-up spot; spots, recordings, occurrences and jobs only
    placed ones (a spot without a position cannot be shown on a map).
    """
    return {
        "spots": cat.placed,
        "spot_summaries": cat.spots,
        "spot_species": cat.spot_species,
        "daily": cat.daily,
        "recordings": cat.recordings,
        "occurrences": cat.occurrences,
        "jobs": cat.job_provenance(cat.published_job_spots),
        "migration": cat.migration,
        "indices": cat.soundscape,
        "snippets": cat.spot_snippets,
        "warnings": audits.index_warnings(cat.spots, cat.verdicts),
    }


def pass_counts(tables: dict[str, DataFrame], public: DataFrame) -> DataFrame:
    """Rows a pass publishes per public project (projects with no rows at all are left out)."""
    parts = []
    for name in REPORTED_TABLES:
        parts.append(tables[name].groupBy("project").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("table_name", F.lit(name)))
    species = (tables["spot_species"].groupBy("project")
               .agg(F.count_distinct("scientific_name").alias("n")).withColumn("table_name", F.lit("species")))
    long = parts[0]
    for p in parts[1:] + [species]:
        long = long.unionByName(p)
    wide = (long.join(public, "project", "left_semi").groupBy("project")
            .pivot("table_name", ["spots", "species", "spot_species", "daily", "recordings", "occurrences", "jobs"])
            .agg(F.first("n")))
    return wide.select("project", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("spots", "species", "spot_species", "daily", "recordings",
                                              "occurrences", "jobs")])


@dataclass
class PassResult:
    out: str
    run_id: str
    counts: DataFrame
    report: DataFrame | None = None


def change_report(spark: SparkSession, out: str, written: dict[str, DataFrame], projects_df: DataFrame,
                  names: list[str] | None = None) -> DataFrame:
    """Rows written and rows deleted per (project, table) against what is published now, for all projects or those named.

    Deleted rows are published keys the pass no longer produces (a keyed anti join);
    a project leaving the catalogue has all its published rows counted as deleted.
    """
    parts, state = [], commits.state(out)
    ours = F.lit(True) if names is None else F.col("project").isin(names)
    present = published_projects(spark, out).filter(ours)
    for name in REPORTED_TABLES:
        keys = TABLE_KEYS[name]
        new = written[name].select(*keys)
        write = new.groupBy("project").agg(F.count(F.lit(1)).alias("written"))
        old = published_table(spark, out, name, state)
        if old is not None:
            gone = old.filter(ours).select(*keys).join(new, keys, "left_anti")
            delete = gone.groupBy("project").agg(F.count(F.lit(1)).alias("deleted"))
        else:
            delete = spark.createDataFrame([], "project string, deleted bigint")
        parts.append(projects_df.unionByName(present).distinct()
                     .join(write, "project", "left").join(delete, "project", "left")
                     .select("project", F.lit(name).alias("table_name"),
                             F.coalesce("written", F.lit(0)).cast("long").alias("written"),
                             F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _stored_positions(spark: SparkSession, out: str) -> DataFrame | None:
    """Where the published catalogue has its spots."""
    spots = published_table(spark, out, "spots")
    return None if spots is None else spots.select("project", "spot_key", "lat", "lon")


def _projects_with_rows(run: str, tables: list[str]) -> set[str]:
    return {p for name in tables for p in storage.partition_values(os.path.join(run, name), "project")}


def published_projects(spark: SparkSession, out: str | None) -> DataFrame:
    """(project) of the catalogue, whether or not a table holds rows of it."""
    named = commits.state(out)["projects"] if out else []
    return spark.createDataFrame([(p,) for p in named], "project string")


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables of a pass into its run folder, by project.

    The writes are independent jobs; they are submitted from a few threads so Spark can
    run them side by side (small tables do not leave the cluster idle). Any failure
    propagates before anything is committed, so a pass publishes all tables or none.
    A project's rows are brought together first, as every task would otherwise add a file to
    every project; Spark still spreads the rows of a large project over tasks.
    """
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        writes = [pool.submit(df.hint("rebalance", F.col("project")).write.partitionBy("project").parquet, os.path.join(folder, name))
                  for name, df in tables.items()]
        for write in writes:
            write.result()
    # Read back with the known schema: a table with no rows has no files to infer it from.
    return {name: df.sparkSession.read.schema(df.schema).parquet(os.path.join(folder, name)) for name, df in tables.items()}


def run_pass(spark: SparkSession, root: str, out: str, run: str, names: list[str] | None = None,
             share_base: str | None = None) -> PassResult:
    """Index the projects named, or all, into an open run folder and publish them.

    Projects of the pass that are not public (or unsafe, gone or empty) leave the catalogue with
    all their rows. What other passes published meanwhile stays.
    """
    raw, folder = RawTables(spark, root), run_dir(out, run)
    if names is not None:
        raw = raw.with_table("project_meta", raw.project_meta.filter(F.col("project").isin(names)))
    cat = Catalogue(spark, tables=raw, share_base=share_base, previous_spots=_stored_positions(spark, out))
    # The clean stage feeds every table: write it once under the run, cutting lineage.
    cat.materialise(os.path.join(folder, "_stage", "clean"))
    species = remember_names(project_names(cat.spot_species), published_table(spark, out, "species"))
    written = write_tables(catalogue_tables(cat) | {"species": species}, folder)
    # Projects whose inputs cannot be used are quarantined with a reason; the rest go on.
    projects.rejected_projects(raw.project_meta).write.parquet(os.path.join(folder, "rejected_projects"))
    # The change report compares with the catalogue as published before this pass.
    report_path = os.path.join(folder, "pass_report")
    change_report(spark, out, written, cat.public_projects, names).write.parquet(report_path)
    # The state is driver-side metadata: one entry per public project folder.
    public = {r["project"] for r in cat.public_projects.collect()}
    cat.release()
    holding, named = public & _projects_with_rows(folder, list(TABLE_KEYS)), _projects_with_rows(folder, ["species"])

    def change(state: dict) -> None:
        if names is None and max(state.get("jobs", {}).values(), default="") < run:
            state.pop("jobs", None)
        commits.replace(state, run, public | set(state["projects"]) if names is None else names, holding, named)

    commits.commit(out, change)
    return PassResult(out, run, pass_counts(written, cat.public_projects), spark.read.parquet(report_path))


def index_all_projects(spark: SparkSession, root: str, out: str | None = None,
                       share_base: str | None = None) -> PassResult:
    """Full pass over every public project.

    With ``share_base``, the address of the share server, jobs are published with the links that are open at this time.
    """
    out = out or scratch_path(spark, "catalogue")
    return run_pass(spark, root, out, commits.begin(out), share_base=share_base)


def index_one_project(spark: SparkSession, root: str, project: str, out: str | None = None,
                      share_base: str | None = None) -> PassResult:
    """Re-index one project: replace only its rows; prune it when it is no longer public."""
    if not is_safe_project_name(project):
        raise UnsafeProjectError(f"unsafe project name: {project!r}")
    out = out or scratch_path(spark, "catalogue")
    if projects.public_projects(RawTables(spark, root).project_meta).filter(F.col("project") == project).isEmpty():
        prune_projects(out, [project])
        return PassResult(out, "", spark.createDataFrame([], COUNTS_SCHEMA))
    return run_pass(spark, root, out, commits.begin(out), [project], share_base)


def index_side_by_side(spark: SparkSession, root: str, out: str | None = None, passes: int = 2) -> DataFrame:
    """Index all public projects in several passes at the same time; returns the counts of the published catalogue.

    Each pass commits on its own when it is done. If one fails, the others still publish before its error is raised.
    """
    out = out or scratch_path(spark, "catalogue")
    public = sorted(r["project"] for r in projects.public_projects(RawTables(spark, root).project_meta).collect())
    shares = [public[i::passes] for i in range(min(passes, len(public)))]
    runs = [commits.begin(out) for _ in shares]
    with ThreadPoolExecutor(max_workers=max(len(shares), 1)) as pool:
        started = [pool.submit(run_pass, spark, root, out, run, names) for run, names in zip(runs, shares)]
    for done in started:
        done.result()
    return published_counts(spark, out)


def publish_jobs(spark: SparkSession, root: str, out: str | None, share_base: str | None, now: int) -> DataFrame:
    """Publish the jobs table alone, with the links open at `now` (epoch seconds), and read it back.

    Links expire more often than detections change, so this table has a run of its own until the next
    full pass. It replaces the jobs of all projects: runs no longer on disk and projects no longer public are gone.
    """
    out = out or scratch_path(spark, "catalogue")
    run = commits.begin(out)
    cat = Catalogue(spark, root, previous_spots=_stored_positions(spark, out))
    rows = cat.job_provenance(cat.job_spots(share_base, now))
    write_tables({"jobs": rows}, run_dir(out, run))
    cat.release()
    holding = storage.partition_values(os.path.join(run_dir(out, run), "jobs"), "project")

    def change(state: dict) -> None:
        newer = {p: r for p, r in state.get("jobs", state["projects"]).items() if r > run}
        state["jobs"] = {p: run for p in holding if state["withdrawn"].get(p, "") < run} | newer

    commits.commit(out, change)
    published = published_table(spark, out, "jobs")
    return spark.createDataFrame([], rows.schema) if published is None else published


def dry_run_index(spark: SparkSession, root: str, published_out: str | None = None) -> DataFrame:
    """What a pass would write and delete per (project, table), without writing anything."""
    raw = RawTables(spark, root)
    cat = Catalogue(spark, tables=raw, previous_spots=_stored_positions(spark, published_out) if published_out else None)
    tables = catalogue_tables(cat)
    public = cat.public_projects
    rows = []
    present = published_projects(spark, published_out)
    for name in REPORTED_TABLES:
        keys = TABLE_KEYS[name]
        new = tables[name].join(public, "project", "left_semi").select(*keys)
        write = new.groupBy("project").agg(F.count(F.lit(1)).alias("would_write"))
        old = published_table(spark, published_out, name) if published_out else None
        if old is not None:
            gone = old.select(*keys).join(new, keys, "left_anti")
            delete = gone.groupBy("project").agg(F.count(F.lit(1)).alias("would_delete"))
        else:
            delete = spark.createDataFrame([], "project string, would_delete bigint")
        projects_df = public.unionByName(present).distinct()
        rows.append(projects_df.join(write, "project", "left").join(delete, "project", "left")
                    .select("project", F.lit(name).alias("table_name"),
                            F.coalesce("would_write", F.lit(0)).cast("long").alias("would_write"),
                            F.coalesce("would_delete", F.lit(0)).cast("long").alias("would_delete")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def prune_projects(out: str, names: list[str]) -> None:
    """Remove projects from the published catalogue (all their tables at once)."""
    commits.withdraw(out, names)


def unused_runs(spark: SparkSession, out: str, hours: float = 0) -> DataFrame:
    """Run folders that no published row comes from: (pass, run, projects, bytes).

    Passes that failed or were replaced leave them behind. Nothing is deleted here. Folders changed within the last
    `hours` are left out, as a pass may still be writing them. The driver looks at one entry per folder.
    """
    before = storage.names(os.path.join(out, "runs"))  # listed first: a run that is committed meanwhile is in use
    used = {run for runs in (r for name, r in commits.state(out).items() if name != "withdrawn") for run in runs.values()}
    rows = []
    for run in before:
        folder = run_dir(out, run)
        size, changed = storage.usage(folder)
        if run not in used and changed <= time.time() - hours * 3600:
            rows.append((int(run), run, sorted(_projects_with_rows(folder, list(TABLE_KEYS))), size))
    return spark.createDataFrame(rows, "pass int, run string, projects array<string>, bytes bigint")


def published_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-project row counts of the catalogue as currently published."""
    tables, state = {}, commits.state(out)
    for name in REPORTED_TABLES:
        df = published_table(spark, out, name, state)
        if df is None:
            df = spark.createDataFrame([], "project string, scientific_name string")
        tables[name] = df
    return pass_counts(tables, published_projects(spark, out))
