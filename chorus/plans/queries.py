"""Named catalogue queries: each takes (spark, input folder) and returns one DataFrame.

These are the jobs a data team runs against a monitoring store. Each builds a
:class:`Catalogue` over the raw tables in the folder and selects one derived
table with its published columns. Parameterised questions take their
parameters as keyword arguments with documented defaults.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import audio, cards, clean, jobs, places, profiles, projects, questions, recordings, registry, rollups
from chorus.operators import snippets as snip
from chorus.operators import weather
from chorus.plans import publish
from chorus.plans.catalogue import Catalogue
from chorus.session import scratch_path
from chorus.sources import storage
from chorus.sources.tables import check_required_columns, table_path
from chorus.streaming import lateness

SPOT = ["project", "spot_key"]
SPOT_SPECIES = ["project", "spot_key", "scientific_name"]

ROLLUP_COLUMNS = ["project", "spot_key", "scientific_name", "common_name", "detection_count", "active_days",
                  "average_confidence", "maximum_confidence", "first_detection_date", "last_detection_date",
                  "iucn_category"]
SPOT_ROLLUP_COLUMNS = ["project", "spot_key", "spot_label", "label_variants", "species_richness",
                       "total_detections", "active_days", "recording_count", "first_recording_date",
                       "last_recording_date", "confidence_floor", "heterogeneous_floor"]


_CATALOGUES: dict[tuple[int, str, str], Catalogue] = {}


def _cat(spark: SparkSession, root: str) -> Catalogue:
    """The session's catalogue of ``root``: questions asked in one session share its plans
    and its persisted clean stage, until a file of the folder changes."""
    key = (id(spark), spark.sparkContext.applicationId, root)
    stamp = storage.stamp(root)
    if key in _CATALOGUES and _CATALOGUES[key].stamp != stamp:
        forget(spark, root)
    if key not in _CATALOGUES:
        _CATALOGUES[key] = Catalogue(spark, root)
        _CATALOGUES[key].stamp = stamp
    return _CATALOGUES[key]


def forget(spark: SparkSession | None = None, root: str | None = None) -> None:
    """Drop memoised catalogues (all, or those of one session or folder) and their persisted stages."""
    for key in list(_CATALOGUES):
        if (spark is None or key[0] == id(spark)) and root in (None, key[2]):
            _CATALOGUES.pop(key).release()


# ------------------------------------------------------------------ projects
def safe_projects(spark, root):
    return projects.safe_projects(_cat(spark, root).raw.project_meta)


def public_projects(spark, root):
    return _cat(spark, root).public_projects


def rejected_projects(spark, root):
    return projects.rejected_projects(_cat(spark, root).raw.project_meta)


def prune_hidden_projects(spark, root, out: str | None = None):
    """Projects that must leave the catalogue; those published under ``out`` do so at once."""
    c = _cat(spark, root)
    hidden = projects.prune_hidden_projects(c.raw.project_meta, c.raw.detections, c.raw.spot_registrations)
    if out:
        published = publish.published_projects(spark, out).join(hidden, "project", "left_semi")
        publish.prune_projects(out, [r["project"] for r in published.collect()])
    return hidden


# ------------------------------------------------------------------ cleaning
def coerce_rows(spark, root):
    return clean.coerce_rows(_cat(spark, root).raw.detections)


def normalise_spot(spark, root):
    return clean.normalise_spot(_cat(spark, root).raw.detections)


def clean_filename(spark, root):
    return clean.clean_filename(_cat(spark, root).raw.detections)


def category_map(spark, root):
    return _cat(spark, root).category_map


def resolve_category(spark, root):
    return clean.resolve_category(_cat(spark, root).categorised)


def conservation_gate(spark, root):
    return clean.conservation_gate(_cat(spark, root).categorised)


def usable_rows(spark, root):
    return clean.usable_rows(_cat(spark, root).categorised)


def dedupe_detections(spark, root):
    return _cat(spark, root).clean.select(*clean.CLEAN_COLUMNS)


def ingest_detections(spark, root, out: str | None = None):
    """Typed detection lines split into usable and quarantined rows.

    Fails naming any missing required column of the detection file. Writes the
    usable lines as the cleaned stage and the rest, with their reason, as the
    quarantine, under ``out`` (a fresh checkpoint-folder path by default).
    """
    check_required_columns(spark.read.parquet(table_path(root, "detections")).columns)
    c = _cat(spark, root)
    split = clean.ingest_detections(c.raw.detections, c.public_projects)
    target = out or scratch_path(spark, "ingest")
    split.filter("ok").write.mode("overwrite").parquet(os.path.join(target, "clean_stage"))
    split.filter("NOT ok").write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return split.select("project", "source_file", "line_no", "spot_key", "observation_date", "confidence", "ok", "reason")


# ------------------------------------------------------------------ rollups
def spot_species_daily(spark, root):
    return _cat(spark, root).daily


def spot_species_rollup(spark, root):
    return _cat(spark, root).spot_species.select(*ROLLUP_COLUMNS)


def spot_rollup(spark, root):
    return _cat(spark, root).spots.select(*SPOT_ROLLUP_COLUMNS)


def hourly_counts(spark, root):
    return rollups.hourly_counts(_cat(spark, root).spot_species)


def daily_pairs(spark, root):
    return rollups.daily_pairs(_cat(spark, root).daily)


def monthly_counts(spark, root):
    return rollups.monthly_counts(_cat(spark, root).daily)


def confidence_floor(spark, root):
    return rollups.confidence_floor(_cat(spark, root).spots)


def common_name_mode(spark, root):
    return rollups.common_name_mode(_cat(spark, root).clean)


def activity_rank(spark, root):
    return _cat(spark, root).activity_rank


def reconcile(spark, root):
    c = _cat(spark, root)
    return rollups.reconcile(c.spots, c.spot_species, c.daily, c.clean)


def approx_species_richness(spark, root):
    return rollups.approx_species_richness(_cat(spark, root).clean)


# ------------------------------------------------------------------ audio
def audio_counts(spark, root):
    return _cat(spark, root).audio_counts


def audio_metadata(spark, root):
    return _cat(spark, root).audio_metadata


def modal_position(spark, root):
    c = _cat(spark, root)
    return audio.modal_position(c.raw.audio_files, c.public_projects)


def parse_recording_name(spark, root):
    return audio.parse_recording_name(_cat(spark, root).raw.audio_files)


def unanalysed_audio(spark, root):
    c = _cat(spark, root)
    return audio.unanalysed_audio(c.raw.audio_files, c.raw.detections, c.public_projects)


def missing_audio(spark, root):
    c = _cat(spark, root)
    return audio.missing_audio(c.recordings, c.raw.audio_files)


# ------------------------------------------------------------------ jobs
# Share links are published under this base; expiry is judged at this moment (epoch seconds).
DEFAULT_SHARE_BASE = "https://files.example.org/"
DEFAULT_NOW = 1767225600  # 2026-01-01T00:00:00Z


def job_manifest(spark, root):
    return _cat(spark, root).job_manifest


def job_facts(spark, root):
    return _cat(spark, root).job_facts


def job_spot_keys(spark, root):
    return _cat(spark, root).job_spot_keys


def job_inputs_label(spark, root):
    c = _cat(spark, root)
    return jobs.job_inputs_label(c.raw.job_manifests, c.public_projects)


def primary_share(spark, root):
    return _cat(spark, root).primary_share


def share_url(spark, root, base_url: str = DEFAULT_SHARE_BASE, now: int = DEFAULT_NOW):
    return _cat(spark, root).share_url(base_url, now)


def exposed_shares(spark, root, now: int = DEFAULT_NOW):
    c = _cat(spark, root)
    return jobs.exposed_shares(c.raw.job_manifests, c.public_projects, c.published_job_spots, now)


def primary_output(spark, root):
    return _cat(spark, root).primary_output


def job_outputs(spark, root):
    return jobs.job_outputs(_cat(spark, root).public_jobs)


def job_spots(spark, root, base_url: str = DEFAULT_SHARE_BASE, now: int = DEFAULT_NOW):
    return _cat(spark, root).job_spots(base_url, now)


def spot_jobs(spark, root):
    c = _cat(spark, root)
    return jobs.spot_jobs(c.placed, c.published_job_spots)


# ------------------------------------------------------------------ places
def latest_coordinates(spark, root):
    return _cat(spark, root).latest_coordinates


def geo_key(spark, root):
    return places.geo_keys(_cat(spark, root).latest_coordinates)


def place_spots(spark, root):
    return _cat(spark, root).placed


def unplaced_spots(spark, root):
    return _cat(spark, root).unplaced


def colocated_spots(spark, root):
    return places.colocated_spots(_cat(spark, root).placed)


# ------------------------------------------------------------------ enrichment
def verdicts(spark, root):
    return _cat(spark, root).verdicts


def migration_join(spark, root):
    return _cat(spark, root).migration


def soundscape_indices(spark, root):
    return _cat(spark, root).soundscape


# ------------------------------------------------------------------ species
def species_dim(spark, root):
    return _cat(spark, root).species_dim


def public_species(spark, root):
    return _cat(spark, root).public_species


def species_search(spark, root, text: str = "an", limit: int = 20, verdict_class: str | None = None):
    c = _cat(spark, root)
    return questions.species_search(c.public_species, text, limit, c.migration if verdict_class else None, verdict_class)


def species_spot_count(spark, root):
    c = _cat(spark, root)
    return questions.species_spot_count(c.public_species, c.placed_public_rollup)


def species_showcase(spark, root, text: str | None = None, verdict_class: str | None = "Migratory"):
    c = _cat(spark, root)
    return questions.species_showcase(c.public_species, c.placed_public_rollup, c.placed, c.migration,
                                      snip.best_snippet(c.spot_snippets), text, verdict_class)


def species_at_spot(spark, root, start="2025-07-01", end=None):
    c = _cat(spark, root)
    return questions.species_at_spot(c.placed_public_rollup, c.placed, c.species_dim, c.daily, c.activity_rank,
                                     c.migration, c.spot_snippets, start, end)


def weather_correlations(spark, root):
    c = _cat(spark, root)
    return weather.weather_correlations(c.spot_species, c.placed, c.daily, c.raw.weather_daily)


def species_document(spark, root, out: str | None = None):
    """Species documents; also written as JSON lines to ``out`` (a fresh checkpoint-folder path by default)."""
    c = _cat(spark, root)
    docs = questions.species_document(c.public_species, c.placed_public_rollup)
    out = out or scratch_path(spark, "species-documents")
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return spark.read.schema(docs.schema).json(out)


# ------------------------------------------------------------------ snippets
def snippet_index(spark, root):
    return _cat(spark, root).snippet_index


def snippet_species(spark, root):
    return _cat(spark, root).snippet_species


def spot_snippets(spark, root):
    return _cat(spark, root).spot_snippets


def best_snippet(spark, root):
    return snip.best_snippet(_cat(spark, root).spot_snippets).drop("snippet_start", "snippet_end")


# ------------------------------------------------------------------ recordings
def recordings_table(spark, root):
    return _cat(spark, root).recordings


def audio_id(spark, root):
    return _cat(spark, root).recordings.select(*SPOT, "filename", "audio_id")


def occurrences(spark, root):
    return _cat(spark, root).occurrences


def spot_recordings(spark, root):
    return _cat(spark, root).spot_recordings


def species_recordings(spark, root):
    return recordings.species_recordings(_cat(spark, root).public_occurrences)


def recording_species(spark, root):
    c = _cat(spark, root)
    return recordings.recording_species(c.spot_recordings, c.public_occurrences, c.species_dim)


def recording_pages(spark, root, page_size: int = 25):
    return recordings.recording_pages(_cat(spark, root).spot_recordings, page_size)


def visible_recordings(spark, root):
    c = _cat(spark, root)
    return recordings.visible_recordings(c.recordings, c.public_occurrences)


# ------------------------------------------------------------------ memory cards and recorders
def read_recorder_cards(spark, root, report: str | None = None):
    """Card files with what their headers tell; spots that can't be placed are also written to ``report``."""
    files = cards.read_recorder_cards(_cat(spark, root).raw.card_files)
    cards.spots_without_fix(files).write.parquet(report or scratch_path(spark, "spots-without-fix"))
    return files


def name_card_recordings(spark, root):
    return cards.name_card_recordings(_cat(spark, root).raw.card_files)


def recorder_outages(spark, root, until: str = "2026-07-01"):
    c = _cat(spark, root)
    return cards.recorder_outages(c.raw.audio_files, audio.parse_recording_name(c.raw.audio_files), c.public_projects, F.lit(until).cast("date"))


# ------------------------------------------------------------------ catalogue questions
# Default windows for the date-window questions: the 2025 breeding season.
DEFAULT_WINDOW = ("2025-04-01", "2025-07-31")


def spots_overview(spark, root):
    c = _cat(spark, root)
    return questions.spots_overview(c.placed, c.placed_public_rollup, c.published_job_spots)


def competition_rank(spark, root):
    c = _cat(spark, root)
    return questions.competition_rank(c.placed, c.placed_public_rollup)


def spots_for_species(spark, root, name: str | None = None, start=None, end=None):
    c = _cat(spark, root)
    return questions.spots_for_species(c.placed_public_rollup, c.daily, c.placed, name, start, end)


def spots_by_migration(spark, root, verdict_class: str = "Resident"):
    c = _cat(spark, root)
    return questions.spots_by_migration(c.migration, c.placed_public_rollup, verdict_class)


def find_spots(spark, root, species: str | None = None, verdict_class: str | None = "Resident",
               start="2025-04-01", end=None):
    """Spots by species, migration class and dates; by default for the class's commonest species."""
    c = _cat(spark, root)
    if species is None and verdict_class and start:
        species = questions.commonest_species(c.migration, c.placed, verdict_class)
        start = start if species else None
    return questions.find_spots(c.placed, c.placed_public_rollup, c.daily, c.migration, species, verdict_class, start, end)


def spot_rank(spark, root):
    return questions.spot_rank(_cat(spark, root).placed_public_rollup)


def threatened_spots(spark, root):
    c = _cat(spark, root)
    return questions.threatened_spots(c.placed, c.spot_species, c.species_dim)


def bird_inventory(spark, root):
    c = _cat(spark, root)
    return questions.bird_inventory(c.placed_public_rollup, c.species_dim)


def top_species(spark, root):
    return questions.top_species(_cat(spark, root).placed_public_rollup)


def spot_hourly(spark, root):
    return _cat(spark, root).spot_hourly


def hour_heatmap(spark, root):
    return questions.hour_heatmap(_cat(spark, root).placed_public_rollup)


def date_window(spark, root, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    c = _cat(spark, root)
    return questions.date_window(c.daily, c.spot_species, c.activity_rank, start, end)


def spot_dossier(spark, root):
    c = _cat(spark, root)
    return questions.spot_dossier(c.placed, c.spots, c.soundscape, c.spot_hourly, c.activity_rank,
                                  c.published_job_spots)


def environment_window(spark, root, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    c = _cat(spark, root)
    return questions.environment_window(c.raw.weather_daily, c.placed, start, end)


def export_spot_features(spark, root, out: str | None = None):
    """GeoJSON point features; the collection is also written as text lines, one feature per line."""
    c = _cat(spark, root)
    features = questions.export_spot_features(c.placed, c.spots)
    features.select("feature").write.mode("overwrite").text(out or scratch_path(spark, "spot-features"))
    return features


def spot_monthly_activity(spark, root):
    c = _cat(spark, root)
    return questions.spot_monthly_activity(c.daily, c.placed_public_rollup)


def comparable_richness(spark, root, days: int = 10):
    c = _cat(spark, root)
    return profiles.comparable_richness(c.placed, c.spots, c.placed_public_rollup, c.daily, days)


def species_profile(spark, root):
    c = _cat(spark, root)
    return profiles.species_profile(c.public_species, c.placed_public_rollup, c.daily, c.migration, c.placed)


def species_metrics(spark, root):
    return profiles.species_metrics(species_profile(spark, root))


def species_first_records(spark, root):
    return questions.species_first_records(_cat(spark, root).placed_public_rollup)


def late_detections(spark, root, lateness_hours: int = 72):
    return lateness.late_detections(_cat(spark, root).clean, lateness_hours)


# ------------------------------------------------------------------ publishing
def index_all_projects(spark, root, out: str | None = None):
    return publish.index_all_projects(spark, root, out).counts


def index_one_project(spark, root, project: str, out: str | None = None):
    return publish.index_one_project(spark, root, project, out).counts


def index_side_by_side(spark, root, out: str | None = None, passes: int = 2):
    return publish.index_side_by_side(spark, root, out, passes)


def publish_job_provenance(spark, root, out: str | None = None, base_url: str = DEFAULT_SHARE_BASE, now: int = DEFAULT_NOW):
    """Publish the jobs table alone, with its download links, and return it as published."""
    rows = publish.publish_jobs(spark, root, out, base_url, now)
    return rows.select(*jobs.JOB, "spot_key", "row_id", "status", "started_at", F.col("finished_at").alias("completed_at"),
                       F.col("url").alias("output_url"), F.col("primary_name").alias("output_file"),
                       F.col("input_label").alias("input_file"), "spots", F.col("params").alias("parameters"),
                       F.col("start_date").alias("date_start"), F.col("end_date").alias("date_end"), "input_files",
                       "outputs", F.size("outputs").cast("long").alias("output_count"))


def dry_run_index(spark, root, published_out: str | None = None):
    return publish.dry_run_index(spark, root, published_out)


def job_results(c: Catalogue):
    """Job count, position, soundscape indices and migration verdicts of each spot.

    The spot '*' holds verdicts pooled over all spots of a project.
    """
    jobs_of = c.job_spot_keys.join(c.job_manifest, jobs.JOB, "left_semi").groupBy(*SPOT).agg(F.count("*").alias("job_count"))
    indices = c.soundscape.groupBy(*SPOT).agg(F.map_from_entries(F.collect_list(F.struct("index_name", "value"))).alias("indices"))
    verdicts = c.verdicts.groupBy(*SPOT).agg(F.array_sort(F.collect_list(F.struct(
        "species", "classification", "sci", "kurtosis", "pmr"))).alias("verdicts"))
    rows = jobs_of
    for part in (c.latest_coordinates, indices, verdicts):
        rows = rows.join(part, SPOT, "full")
    return rows.filter("spot_key <> ''").select(
        *SPOT, F.coalesce("job_count", F.lit(0)).alias("job_count"), "lat", "lon",
        F.coalesce("indices", F.create_map().cast("map<string,double>")).alias("indices"), F.coalesce("verdicts", F.array()).alias("verdicts"))


def validate_spots(spark, root):
    return registry.validate_spots(_cat(spark, root).raw.spot_registrations).drop("latitude", "longitude")


def register_spots(spark, root, registered: str | None = None):
    """Apply registration batches against the table at ``registered``.

    Created spots are appended to it, and rejected and conflicting rows with their reason
    to the table beside it, ``<registered>-refused``.
    """
    registered = registered or scratch_path(spark, "registered-spots")
    known = spark.read.parquet(registered) if storage.exists(registered) else None
    # Written first: the result must not see the spots it adds.
    path = scratch_path(spark, "registrations")
    registry.register_spots(_cat(spark, root).raw.spot_registrations, known).write.parquet(path)
    result = spark.read.parquet(path)
    result.filter("status = 'created'").drop("status", "reason").write.mode("append").parquet(registered)
    result.filter("status <> 'created'").drop("canonical_row_no").write.mode("append").parquet(f"{registered}-refused")
    return result.select("batch_id", "row_no", "status", "canonical_row_no")


__all__ = [n for n, v in list(globals().items())
           if callable(v) and getattr(v, "__module__", None) == __name__ and not n.startswith("_")]
