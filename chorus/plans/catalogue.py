"""Every derived table of one indexing pass, built lazily from one input folder.

``Catalogue(spark, root)`` opens the raw tables under ``root`` and exposes each
derived table as a DataFrame attribute. Nothing runs until an action: a query
is one logical plan over the raw tables, so Catalyst prunes columns, pushes
filters into the Parquet scans and reuses shared exchanges. Attributes are
memoised so the same sub-plan object is shared by every consumer within a pass;
:meth:`materialise` writes the clean-detection stage to the checkpoint folder
when many outputs are produced from it in one job.
"""

from __future__ import annotations

import time
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from chorus.operators import (audio, clean, enrich, jobs, places, projects, questions, recordings, rollups,
                              snippets, species)
from chorus.session import scratch_path
from chorus.sources.tables import RawTables


class Catalogue:
    """Derived tables of a pass over the raw tables in ``root``.

    ``previous_spots`` is the spots table of the last published pass (project,
    spot_key, lat, lon); positions stored there are kept when no new one arrives.
    ``share_base`` is the address of the server that serves the jobs' shares; without
    one, published jobs carry no links.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, *, tables: RawTables | None = None,
                 previous_spots: DataFrame | None = None, share_clean: bool = True,
                 share_base: str | None = None):
        self.spark = spark
        self.raw = tables if tables is not None else RawTables(spark, root)
        self.previous_spots = previous_spots
        self.share_clean = share_clean
        self.share_base = share_base

    # ---------------------------------------------------------------- projects
    @cached_property
    def project_status(self) -> DataFrame:
        return projects.project_status(self.raw.project_meta)

    @cached_property
    def public_projects(self) -> DataFrame:
        return projects.public_projects(self.raw.project_meta)

    # ---------------------------------------------------------------- cleaning
    @cached_property
    def category_map(self) -> DataFrame:
        return clean.category_map(self.raw.category_cache, self.public_projects)

    @cached_property
    def categorised(self) -> DataFrame:
        """Typed lines of public projects with their resolved category (before the gate)."""
        return clean.with_category(clean.typed_detections(self.raw.detections, self.public_projects),
                                   self.category_map)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean detections (published columns plus ``arrived_at`` for first-row rules).

        Each consumer prunes different columns, so without sharing Spark would rerun
        scan, gate and dedupe once per consumer. The stage is persisted (memory, then
        disk); lost blocks are recomputed from lineage if an executor goes away.
        """
        df = self._cleaned()
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.share_clean else df

    def _cleaned(self) -> DataFrame:
        return clean.clean_detections(self.raw.detections, self.public_projects, self.category_map)

    def materialise(self, path: str) -> "Catalogue":
        """Write the clean stage once and read it back, cutting lineage for a multi-output job."""
        # Not the persisted table: its rows would be kept a second time, only to be written and dropped.
        self._cleaned().write.mode("overwrite").parquet(path)
        self.__dict__["clean"] = self.spark.read.parquet(path)
        return self

    def release(self) -> None:
        """Give back the memory and disk of the tables this catalogue shares."""
        for table in list(self.__dict__.values()):
            if isinstance(table, DataFrame) and table.is_cached:
                table.unpersist()

    # ---------------------------------------------------------------- rollups
    @cached_property
    def daily(self) -> DataFrame:
        return rollups.spot_species_daily(self.clean)

    @cached_property
    def species_core(self) -> DataFrame:
        return rollups.species_core(self.clean)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Write an aggregated table that many outputs read (small next to the detections), and read it back.

        Plans above it start from its files: persisted tables would nest in each other, and planning
        would take longer than the work.
        """
        if not self.share_clean:
            return df
        path = scratch_path(self.spark, f"shared-{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def spot_species(self) -> DataFrame:
        """Spot x species rollup (with its 24-hour histogram column)."""
        return self._shared(rollups.spot_species_rollup(self.species_core, self.daily), "spot-species")

    @cached_property
    def audio_counts(self) -> DataFrame:
        return audio.audio_counts(self.raw.audio_files, self.public_projects)

    @cached_property
    def spots(self) -> DataFrame:
        return self._shared(rollups.spot_rollup(self.clean, self.spot_species, self.daily, self.audio_counts), "spots")

    @cached_property
    def activity_rank(self) -> DataFrame:
        return rollups.activity_rank(self.spot_species)

    # ---------------------------------------------------------------- audio
    @cached_property
    def audio_metadata(self) -> DataFrame:
        return audio.audio_metadata(self.raw.audio_files, self.public_projects)

    # ---------------------------------------------------------------- jobs
    @cached_property
    def job_manifest(self) -> DataFrame:
        return jobs.job_manifest(self.raw.job_manifests, self.public_projects, self.raw.audio_files)

    @cached_property
    def jobs(self) -> DataFrame:
        """Job manifest rows with their order and full manifest columns."""
        return jobs.ordered_jobs(self.raw.job_manifests, self.job_manifest)

    @cached_property
    def public_jobs(self) -> DataFrame:
        """All job rows of public projects (spot folders included), copies removed."""
        return jobs.public_jobs(self.raw.job_manifests, self.public_projects)

    @cached_property
    def job_facts(self) -> DataFrame:
        return jobs.job_facts(self.jobs)

    @cached_property
    def job_spot_keys(self) -> DataFrame:
        return jobs.job_spot_keys(self.raw.job_manifests, self.public_projects)

    @cached_property
    def primary_output(self) -> DataFrame:
        return jobs.primary_output(self.public_jobs)

    @cached_property
    def primary_share(self) -> DataFrame:
        return jobs.primary_share(self.public_jobs)

    def share_url(self, base_url: str | None, now: int) -> DataFrame:
        return jobs.share_url(self.public_jobs, self.primary_share, base_url, now)

    def job_spots(self, base_url: str | None = None, now: int = 0) -> DataFrame:
        return jobs.job_spots(self.job_spot_keys, self.jobs, self.placed, self.job_facts,
                              self.primary_output, self.share_url(base_url, now))

    @cached_property
    def published_job_spots(self) -> DataFrame:
        """Job rows per placed spot as published, with the links that are open now."""
        return self._shared(self.job_spots(self.share_base, int(time.time())), "published-job-spots")

    def job_provenance(self, listed: DataFrame) -> DataFrame:
        """Job rows per placed spot with the jobs' parameters, inputs and outputs."""
        inputs = jobs.job_inputs_label(self.raw.job_manifests, self.public_projects)
        return jobs.with_provenance(listed, self.public_jobs, self.job_facts, inputs)

    # ---------------------------------------------------------------- places
    @cached_property
    def latest_coordinates(self) -> DataFrame:
        return places.latest_coordinates(self.raw.geo_points, self.job_manifest)

    @cached_property
    def placed(self) -> DataFrame:
        """place_spots: rolled-up spots with a known position."""
        return self._shared(places.place_spots(self.spots, self.latest_coordinates, self.previous_spots), "placed")

    @cached_property
    def unplaced(self) -> DataFrame:
        return places.unplaced_spots(self.spots, self.placed)

    # ---------------------------------------------------------------- enrichment
    @cached_property
    def verdicts(self) -> DataFrame:
        return enrich.verdicts(self.raw.verdict_rows, self.job_manifest)

    @cached_property
    def migration(self) -> DataFrame:
        return enrich.migration_join(self.spot_species, self.verdicts)

    @cached_property
    def soundscape(self) -> DataFrame:
        return enrich.soundscape_indices(self.raw.soundscape_rows, self.job_manifest)

    # ---------------------------------------------------------------- species
    @cached_property
    def species_dim(self) -> DataFrame:
        return self._shared(species.species_dim(self.spot_species), "species-dim")

    @cached_property
    def public_species(self) -> DataFrame:
        return species.public_species(self.species_dim, self.spot_species, self.placed)

    @cached_property
    def placed_public_rollup(self) -> DataFrame:
        """Spot x species rows at placed spots whose species is public."""
        return species.placed_public_rollup(self.spot_species, self.placed, self.public_species)

    # ---------------------------------------------------------------- snippets
    @cached_property
    def snippet_index(self) -> DataFrame:
        return snippets.snippet_index(self.raw.snippet_entries, self.public_projects)

    @cached_property
    def snippet_species(self) -> DataFrame:
        return snippets.snippet_species(self.raw.snippet_entries, self.snippet_index, self.spot_species,
                                        self.species_dim)

    @cached_property
    def spot_snippets(self) -> DataFrame:
        return snippets.spot_snippets(self.raw.snippet_entries, self.snippet_index, self.snippet_species,
                                      self.spot_species)

    # ---------------------------------------------------------------- recordings
    @cached_property
    def recordings(self) -> DataFrame:
        return recordings.recordings(self.clean, self.placed, self.audio_metadata)

    @cached_property
    def occurrences(self) -> DataFrame:
        return recordings.occurrences(self.clean, self.placed)

    @cached_property
    def public_occurrences(self) -> DataFrame:
        return self.occurrences.join(self.public_species.select("scientific_name"), "scientific_name",
                                     "left_semi")

    @cached_property
    def spot_recordings(self) -> DataFrame:
        return self._shared(recordings.spot_recordings(self.recordings, self.public_occurrences), "spot-recordings")

    # ---------------------------------------------------------------- per-spot views
    @cached_property
    def spot_hourly(self) -> DataFrame:
        return questions.spot_hourly(self.placed, self.placed_public_rollup)

