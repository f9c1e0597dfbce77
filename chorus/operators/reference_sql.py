"""Reference SQL (DuckDB dialect) stating what the catalogue queries return.

Each constant is a standalone query over the raw tables registered as views
under their own names. They are written for clarity, not speed, and serve as an
independent statement of the rules to compare the Spark jobs against. One
simplification: DuckDB has no full Unicode case folding, so spot keys here use
``lower``; the two agree on every text without characters such as 'ß'.
Queries whose result the rules leave partly open (which of two differing rows of
one key is kept) or that need a previous published state have no statement here.
Parameterised questions are stated for the parameters the named queries use by
default (share base and moment, the 2025-04-01..2025-07-31 window, class Resident).
"""

from __future__ import annotations

# Python's str.isspace() characters as an RE2 class (the white space removed from spot keys).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _spot_key(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '{_WS}+', '', 'g'))"


def _truthy(path: str) -> str:
    return f"""CASE json_type(meta_json, '{path}')
        WHEN 'BOOLEAN' THEN json_extract(meta_json, '{path}')::BOOLEAN
        WHEN 'BIGINT' THEN json_extract(meta_json, '{path}')::DOUBLE <> 0
        WHEN 'UBIGINT' THEN json_extract(meta_json, '{path}')::DOUBLE <> 0
        WHEN 'DOUBLE' THEN json_extract(meta_json, '{path}')::DOUBLE <> 0
        WHEN 'VARCHAR' THEN length(json_extract_string(meta_json, '{path}')) > 0
        WHEN 'ARRAY' THEN json_array_length(json_extract(meta_json, '{path}')) > 0
        WHEN 'OBJECT' THEN json_extract(meta_json, '{path}')::VARCHAR <> '{{}}'
        ELSE false END"""


PUBLIC_PROJECTS_SQL = f"""
SELECT project FROM project_meta
WHERE NOT starts_with(project, '.')
  AND regexp_full_match(project, '[A-Za-z0-9_][A-Za-z0-9_.-]{{0,63}}')
  AND position('..' IN project) = 0
  AND meta_json IS NOT NULL AND json_valid(meta_json) AND json_type(meta_json) = 'OBJECT'
  AND ({_truthy('$.is_public')}
       OR (json_type(meta_json, '$.visibility') = 'VARCHAR'
           AND lower(json_extract_string(meta_json, '$.visibility')) = 'public'))
"""

CATEGORY_MAP_SQL = f"""
SELECT project, lower({_strip('scientific_name')}) AS name_key, max(upper({_strip('category')})) AS category
FROM category_cache
WHERE project IN ({PUBLIC_PROJECTS_SQL})
  AND {_strip('scientific_name')} <> '' AND {_strip('category')} <> ''
GROUP BY 1, 2
"""

_DROPPED = ("'EX','EW','CR','EN','EXTINCT','EXTINCT IN THE WILD','CRITICALLY ENDANGERED','ENDANGERED',"
            "'UNKNOWN','UNASSIGNED','NOT EVALUATED','NE','DD','DATA DEFICIENT','','NONE','NAN','NULL'")

CATEGORISED_SQL = f"""
SELECT d.*,
       CASE WHEN regexp_full_match(d.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(d.date, '%Y-%m-%d')::DATE END AS observation_date,
       CASE WHEN isnan(d.confidence) THEN NULL ELSE d.confidence END AS conf,
       CASE WHEN d.hour BETWEEN 0 AND 23 THEN d.hour END AS hour_ok,
       {_spot_key('d.spot')} AS spot_key,
       {_strip('d.spot')} AS spot_label,
       CASE WHEN {_strip('d.iucn_category')} <> '' THEN {_strip('d.iucn_category')} ELSE m.category END AS category
FROM detections d
LEFT JOIN ({CATEGORY_MAP_SQL}) m
  ON m.project = d.project AND m.name_key = lower({_strip('d.scientific_name')})
WHERE d.project IN ({PUBLIC_PROJECTS_SQL})
"""

# Copies at the same arrival position are ordered by their remaining values.
_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "common_name", "filepath", "spot", "date", "hour_ok", "end_time", "label", "min_confidence", "iucn_category",
    "audio_id", "observation_date", "spot_key", "spot_label", "category"))

CLEAN_DETECTIONS_SQL = f"""
SELECT project, source_file, line_no, arrived_at, spot_key, spot_label, scientific_name, common_name,
       conf AS confidence, observation_date, hour_ok AS hour, filename, start_time, end_time,
       min_confidence, category, audio_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY project, filename, start_time, scientific_name, conf
                               ORDER BY arrived_at, source_file, line_no, {_TIE_BREAK}) AS rn
  FROM ({CATEGORISED_SQL})
  WHERE coalesce(upper({_strip('category')}), 'UNKNOWN') NOT IN ({_DROPPED})
    AND spot_key IS NOT NULL AND spot_key NOT IN ('', 'nan', 'none')
    AND observation_date IS NOT NULL AND scientific_name IS NOT NULL AND conf IS NOT NULL
) WHERE rn = 1
"""

DEDUPE_DETECTIONS_SQL = f"""
SELECT project, source_file, line_no, spot_key, spot_label, scientific_name, common_name, confidence,
       observation_date, hour, filename, start_time, end_time, min_confidence, category, audio_id
FROM ({CLEAN_DETECTIONS_SQL})
"""

SPOT_SPECIES_DAILY_SQL = f"""
SELECT project, spot_key, scientific_name, observation_date, count(*) AS detection_count
FROM ({CLEAN_DETECTIONS_SQL}) GROUP BY ALL
"""

SPOT_SPECIES_ROLLUP_SQL = f"""
WITH c AS ({CLEAN_DETECTIONS_SQL}),
names AS (
  SELECT project, spot_key, scientific_name, common_name,
         row_number() OVER (PARTITION BY project, spot_key, scientific_name
                            ORDER BY count(*) DESC, common_name) AS r
  FROM c WHERE common_name IS NOT NULL GROUP BY 1, 2, 3, 4),
cats AS (
  SELECT project, spot_key, scientific_name, category,
         row_number() OVER (PARTITION BY project, spot_key, scientific_name
                            ORDER BY arrived_at, source_file, line_no) AS r
  FROM c WHERE category IS NOT NULL),
agg AS (
  SELECT project, spot_key, scientific_name, count(*) AS detection_count,
         count(DISTINCT observation_date) AS active_days,
         round(avg(confidence), 4)::DOUBLE AS average_confidence,
         round(max(confidence), 4)::DOUBLE AS maximum_confidence,
         min(observation_date) AS first_detection_date, max(observation_date) AS last_detection_date
  FROM c GROUP BY ALL)
SELECT a.project, a.spot_key, a.scientific_name, n.common_name, a.detection_count, a.active_days,
       a.average_confidence, a.maximum_confidence, a.first_detection_date, a.last_detection_date,
       k.category AS iucn_category
FROM agg a
LEFT JOIN names n USING (project, spot_key, scientific_name)
LEFT JOIN cats k USING (project, spot_key, scientific_name)
WHERE coalesce(n.r, 1) = 1 AND coalesce(k.r, 1) = 1
"""

ACTIVITY_RANK_SQL = f"""
SELECT project, spot_key, scientific_name, count(*) AS detection_count,
       row_number() OVER (PARTITION BY project, spot_key ORDER BY count(*) DESC, scientific_name)::INTEGER
         AS activity_rank
FROM ({CLEAN_DETECTIONS_SQL}) GROUP BY 1, 2, 3
"""

_AUDIO_COUNTS = f"""
SELECT project, spot_key, arg_max(n, spot_dir) AS file_count FROM (
  SELECT project, spot_dir, {_spot_key('spot_dir')} AS spot_key, count(*) AS n
  FROM (SELECT DISTINCT project, spot_dir, filename FROM audio_files)
  WHERE project IN ({PUBLIC_PROJECTS_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

SPOT_ROLLUP_SQL = f"""
WITH c AS ({CLEAN_DETECTIONS_SQL}),
labels AS (
  SELECT project, spot_key, spot_label,
         row_number() OVER (PARTITION BY project, spot_key ORDER BY count(*) DESC, spot_label) AS r
  FROM c GROUP BY 1, 2, 3),
agg AS (
  SELECT project, spot_key, list_sort(list_distinct(list(spot_label))) AS label_variants,
         count(DISTINCT scientific_name) AS species_richness, count(*) AS total_detections,
         count(DISTINCT observation_date) AS active_days, count(DISTINCT filename) AS distinct_files,
         min(observation_date) AS first_recording_date, max(observation_date) AS last_recording_date,
         max(min_confidence) AS confidence_floor,
         (max(min_confidence) IS NULL OR count(DISTINCT min_confidence) > 1
          OR count(min_confidence) <> count(*)) AS heterogeneous_floor
  FROM c GROUP BY ALL)
SELECT a.project, a.spot_key, l.spot_label, a.label_variants, a.species_richness, a.total_detections,
       a.active_days, coalesce(ac.file_count, a.distinct_files) AS recording_count,
       a.first_recording_date, a.last_recording_date, a.confidence_floor, a.heterogeneous_floor
FROM agg a JOIN labels l ON l.project = a.project AND l.spot_key = a.spot_key AND l.r = 1
LEFT JOIN ({_AUDIO_COUNTS}) ac ON ac.project = a.project AND ac.spot_key = a.spot_key
"""

USABLE_ROWS_SQL = f"""
SELECT project, count(*) AS gated_in,
       sum(CASE WHEN NOT (bs OR bd OR bsp OR bc) THEN 1 ELSE 0 END) AS usable,
       sum(bs::INT) AS bad_spot, sum(bd::INT) AS bad_date, sum(bsp::INT) AS bad_species,
       sum(bc::INT) AS bad_confidence
FROM (
  SELECT project,
         (spot_key IS NULL OR spot_key IN ('', 'nan', 'none')) AS bs,
         observation_date IS NULL AS bd, scientific_name IS NULL AS bsp, conf IS NULL AS bc
  FROM ({CATEGORISED_SQL})
  WHERE coalesce(upper({_strip('category')}), 'UNKNOWN') NOT IN ({_DROPPED}))
GROUP BY project
"""

CONSERVATION_GATE_SQL = f"""
SELECT project, coalesce(upper({_strip('category')}), 'UNKNOWN') AS gate_category, count(*) AS lines,
       coalesce(upper({_strip('category')}), 'UNKNOWN') NOT IN ({_DROPPED}) AS kept
FROM ({CATEGORISED_SQL}) GROUP BY ALL
"""


def oracle_statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {**_backbone(), **oracle_statements_extra(), **oracle_statements_catalogue(), **oracle_statements_jobs(),
            **oracle_statements_questions()}


def _backbone() -> dict[str, str]:
    return {
        "public_projects": PUBLIC_PROJECTS_SQL,
        "category_map": CATEGORY_MAP_SQL,
        "dedupe_detections": DEDUPE_DETECTIONS_SQL,
        "spot_species_daily": SPOT_SPECIES_DAILY_SQL,
        "spot_species_rollup": SPOT_SPECIES_ROLLUP_SQL,
        "spot_rollup": SPOT_ROLLUP_SQL,
        "activity_rank": ACTIVITY_RANK_SQL,
        "usable_rows": USABLE_ROWS_SQL,
        "conservation_gate": CONSERVATION_GATE_SQL,
    }


# ------------------------------------------------------------------ side tables
JOB_MANIFEST_SQL = f"""
SELECT project, script, job_id,
       row_number() OVER (PARTITION BY project ORDER BY dir_mtime, script, job_id)::INTEGER AS job_order
FROM (SELECT DISTINCT ON (project, script, job_id) * FROM job_manifests) j
WHERE project IN ({PUBLIC_PROJECTS_SQL})
  AND NOT starts_with(script, '.') AND script NOT IN ('dataset', '__pycache__')
  AND NOT EXISTS (SELECT 1 FROM audio_files a WHERE a.project = j.project AND a.spot_dir = j.script)
"""

LATEST_COORDINATES_SQL = f"""
WITH jo AS (SELECT project, job_id, max(job_order) AS job_order FROM ({JOB_MANIFEST_SQL}) GROUP BY ALL),
items AS (
  SELECT g.project, {_spot_key('g.name')} AS spot_key, g.lat, g.lon, jo.job_order, g.pos
  FROM (SELECT DISTINCT ON (project, job_id, pos) * FROM geo_points) g
  JOIN jo ON jo.project = g.project AND jo.job_id = g.job_id
  WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL AND NOT isnan(g.lat) AND NOT isnan(g.lon)
    AND g.lat BETWEEN -90 AND 90 AND g.lon BETWEEN -180 AND 180)
SELECT project, spot_key, arg_max(lat, job_order * 1000000 + pos) AS lat, arg_max(lon, job_order * 1000000 + pos) AS lon
FROM items WHERE spot_key <> '' GROUP BY ALL
"""

GEO_KEY_SQL = f"""
SELECT project, spot_key, printf('%.5f', lat) || ':' || printf('%.5f', lon) AS geo_key
FROM ({LATEST_COORDINATES_SQL})
"""

AUDIO_COUNTS_SQL = _AUDIO_COUNTS

AUDIO_METADATA_SQL = f"""
SELECT project, spot_dir, filename, {_spot_key('spot_dir')} AS spot_key,
       coalesce(lower(filename) LIKE '%.wav', false) AS is_wav,
       CASE WHEN lower(filename) LIKE '%.wav' AND frames IS NOT NULL AND sample_rate > 0
            THEN round(frames::DECIMAL(38, 10) / sample_rate, 3)::DOUBLE END AS duration_s,
       CASE WHEN lower(filename) LIKE '%.wav' THEN sample_rate END AS sample_rate
FROM (SELECT DISTINCT ON (project, spot_dir, filename) * FROM audio_files)
WHERE project IN ({PUBLIC_PROJECTS_SQL})
"""

VERDICTS_SQL = f"""
WITH jo AS (SELECT project, job_id, max(job_order) AS job_order FROM ({JOB_MANIFEST_SQL}) GROUP BY ALL),
rows AS (
  SELECT v.*, jo.job_order,
         EXISTS (SELECT 1 FROM verdict_rows b WHERE b.project = v.project AND b.job_id = v.job_id
                 AND b.file_kind = 'by_spot') AS job_by_spot
  FROM (SELECT DISTINCT ON (project, job_id, file_kind, row_no) * FROM verdict_rows) v
  JOIN jo ON jo.project = v.project AND jo.job_id = v.job_id),
chosen AS (
  SELECT *, CASE WHEN file_kind = 'by_spot' THEN {_spot_key('spot')} ELSE '*' END AS spot_key
  FROM rows WHERE (file_kind = 'by_spot' AND job_by_spot) OR (file_kind = 'all_species' AND NOT job_by_spot)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY project, spot_key, species ORDER BY job_order DESC, row_no DESC) AS r
  FROM chosen),
pooled AS (SELECT project, NOT bool_or(job_by_spot) AS pooled FROM rows GROUP BY project)
SELECT r.project, r.spot_key, r.species, r.classification,
       CASE WHEN isnan(sci) THEN NULL ELSE sci END AS sci,
       CASE WHEN isnan(kurtosis) THEN NULL ELSE kurtosis END AS kurtosis,
       CASE WHEN isnan(pmr) THEN NULL ELSE pmr END AS pmr, r.total_detections, p.pooled
FROM ranked r JOIN pooled p USING (project) WHERE r.r = 1
"""

SOUNDSCAPE_INDICES_SQL = f"""
WITH jo AS (SELECT project, job_id, max(job_order) AS job_order FROM ({JOB_MANIFEST_SQL}) GROUP BY ALL),
rows AS (
  SELECT s.project, s.file_name, s.layout, s.row_no, {_spot_key('s.spot')} AS spot_key,
         {_strip('s.index_name')} AS index_name, jo.job_order,
         CASE WHEN isnan(TRY_CAST({_strip('s.value_text')} AS DOUBLE)) THEN NULL
              ELSE TRY_CAST({_strip('s.value_text')} AS DOUBLE) END AS value
  FROM (SELECT DISTINCT ON (project, job_id, file_name, index_name, row_no) * FROM soundscape_rows) s
  JOIN jo ON jo.project = s.project AND jo.job_id = s.job_id),
vals AS (
  SELECT project, spot_key, index_name, job_order, file_name, row_no,
         round(value::DECIMAL(38, 10), 4)::DOUBLE AS value
  FROM rows WHERE layout = 'long' AND value IS NOT NULL AND index_name <> ''
  UNION ALL
  SELECT project, spot_key, index_name, job_order, file_name, max(row_no),
         round(avg(value::DECIMAL(38, 10)), 4)::DOUBLE
  FROM rows WHERE layout = 'wide' AND value IS NOT NULL AND index_name <> '' GROUP BY 1, 2, 3, 4, 5)
SELECT project, spot_key, index_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY project, spot_key, index_name
                               ORDER BY job_order DESC, file_name DESC, row_no DESC) AS r FROM vals)
WHERE r = 1
"""

SNIPPET_INDEX_SQL = f"""
SELECT project, pos, entry_key,
       CASE WHEN entry_kind <> 'object' THEN 'not_object'
            WHEN snippet_rel_path IS NULL OR {_strip('snippet_rel_path')} = '' THEN 'no_path' END AS skip_reason,
       CASE WHEN entry_kind = 'object' AND coalesce({_strip('snippet_rel_path')}, '') <> ''
            THEN coalesce(max_confidence, 0.0) END AS confidence,
       CASE WHEN entry_kind = 'object' AND coalesce({_strip('snippet_rel_path')}, '') <> ''
            THEN regexp_extract(snippet_rel_path, '([^/]*)$', 1) END AS snippet_file
FROM (SELECT DISTINCT ON (project, pos) * FROM snippet_entries)
WHERE project IN ({PUBLIC_PROJECTS_SQL})
"""

VALIDATE_SPOTS_SQL = f"""
SELECT batch_id, row_no, p AS source_project_id, s AS source_spot_id, n AS name,
       CASE WHEN d <> '' THEN d END AS description, reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
      WHEN p IS NULL OR p = '' THEN 'blank_project' WHEN length(p) > 120 THEN 'project_too_long'
      WHEN s IS NULL OR s = '' THEN 'blank_spot' WHEN length(s) > 120 THEN 'spot_too_long'
      WHEN n IS NULL OR n = '' THEN 'blank_name' WHEN length(n) > 200 THEN 'name_too_long'
      WHEN latitude IS NULL OR isnan(latitude) OR latitude NOT BETWEEN -90 AND 90 THEN 'bad_latitude'
      WHEN longitude IS NULL OR isnan(longitude) OR longitude NOT BETWEEN -180 AND 180 THEN 'bad_longitude'
    END AS reason
  FROM (SELECT batch_id, row_no, latitude, longitude, {_strip('source_project_id')} AS p,
               {_strip('source_spot_id')} AS s, {_strip('name')} AS n, {_strip('description')} AS d
        FROM (SELECT DISTINCT ON (batch_id, row_no) * FROM spot_registrations)))
"""

LEDGER_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT project, regexp_extract({_strip('line')}, '([^/]*)$', 1) AS name FROM processed_lines
           WHERE project IN ({PUBLIC_PROJECTS_SQL})),
d AS (SELECT DISTINCT project, regexp_extract({_strip('filename')}, '([^/]*)$', 1) AS name FROM detections
      WHERE project IN ({PUBLIC_PROJECTS_SQL}) AND filename IS NOT NULL)
SELECT coalesce(l.project, d.project) AS project, coalesce(l.name, d.name) AS name,
       CASE WHEN l.name IS NULL THEN 'not_logged' ELSE 'no_detections' END AS side
FROM (SELECT * FROM l WHERE {_strip('name')} <> '') l
FULL JOIN (SELECT * FROM d WHERE {_strip('name')} <> '') d ON l.project = d.project AND l.name = d.name
WHERE l.name IS NULL OR d.name IS NULL
"""

JOB_INPUTS_LABEL_SQL = f"""
SELECT project, script, job_id, len(files)::BIGINT AS recording_count,
       CASE WHEN len(files) > 0 THEN 'aggregate.csv + ' || len(files) || ' recording(s)' ELSE 'aggregate.csv' END
         AS input_label,
       files AS input_files
FROM (SELECT project, script, job_id,
             list_sort(list_distinct(list_filter(coalesce([a.filename FOR a IN audio_spots], []),
                                                 lambda x: x IS NOT NULL))) AS files
      FROM (SELECT DISTINCT ON (project, script, job_id) * FROM job_manifests)
      WHERE project IN ({PUBLIC_PROJECTS_SQL}))
"""

PARSE_RECORDING_NAME_SQL = """
SELECT project, spot_dir, filename,
       CASE WHEN m THEN regexp_extract(filename, '^(.+)_([0-9]{8})_([0-9]{6})\\.[A-Za-z0-9]+$', 1) END AS name_spot,
       CASE WHEN m THEN try_strptime(regexp_extract(filename, '_([0-9]{8})_[0-9]{6}\\.[A-Za-z0-9]+$', 1), '%Y%m%d')::DATE
            END AS recorded_date,
       CASE WHEN m THEN try_strptime(regexp_extract(filename, '_([0-9]{8}_[0-9]{6})\\.[A-Za-z0-9]+$', 1),
                                     '%Y%m%d_%H%M%S') END AS recorded_at
FROM (SELECT *, regexp_full_match(filename, '(.+)_([0-9]{8})_([0-9]{6})\\.[A-Za-z0-9]+') AS m
      FROM (SELECT DISTINCT ON (project, spot_dir, filename) * FROM audio_files))
"""


def oracle_statements_extra() -> dict[str, str]:
    return {
        "job_manifest": JOB_MANIFEST_SQL,
        "latest_coordinates": LATEST_COORDINATES_SQL,
        "geo_key": GEO_KEY_SQL,
        "audio_counts": AUDIO_COUNTS_SQL,
        "audio_metadata": AUDIO_METADATA_SQL,
        "verdicts": VERDICTS_SQL,
        "soundscape_indices": SOUNDSCAPE_INDICES_SQL,
        "snippet_index": SNIPPET_INDEX_SQL,
        "validate_spots": VALIDATE_SPOTS_SQL,
        "job_inputs_label": JOB_INPUTS_LABEL_SQL,
        "parse_recording_name": PARSE_RECORDING_NAME_SQL,
    }


# ------------------------------------------------------------------ catalogue level
PLACED_SQL = f"""
SELECT s.project, s.spot_key, s.spot_label AS name, c.lat, c.lon,
       printf('%.5f', c.lat) || ':' || printf('%.5f', c.lon) AS geo_key
FROM ({SPOT_ROLLUP_SQL}) s JOIN ({LATEST_COORDINATES_SQL}) c USING (project, spot_key)
"""

SPECIES_DIM_SQL = f"""
WITH c AS ({CLEAN_DETECTIONS_SQL}),
r AS ({SPOT_SPECIES_ROLLUP_SQL}),
names AS (SELECT project, scientific_name, arg_min(common_name, spot_key) AS common_name FROM r GROUP BY ALL),
cats AS (SELECT project, scientific_name, category FROM (
           SELECT *, row_number() OVER (PARTITION BY project, scientific_name
                                        ORDER BY spot_key, arrived_at, source_file, line_no) AS k
           FROM c WHERE category IS NOT NULL) WHERE k = 1),
per AS (SELECT n.project, n.scientific_name, n.common_name, k.category
        FROM names n LEFT JOIN cats k USING (project, scientific_name))
SELECT scientific_name, common_name, category FROM (
  SELECT *, row_number() OVER (PARTITION BY scientific_name ORDER BY project DESC) AS k FROM per) WHERE k = 1
"""

PUBLIC_SPECIES_SQL = f"""
SELECT d.* FROM ({SPECIES_DIM_SQL}) d
WHERE d.category IS NOT NULL AND upper({_strip('d.category')}) NOT IN ({_DROPPED})
  AND d.scientific_name IN (SELECT r.scientific_name FROM ({SPOT_SPECIES_ROLLUP_SQL}) r
                            JOIN ({PLACED_SQL}) p USING (project, spot_key))
"""

THREATENED_SPOTS_SQL = f"""
SELECT project, spot_key, name, threatened_richness,
       row_number() OVER (ORDER BY threatened_richness DESC, name, project, spot_key)::INTEGER AS rank
FROM (SELECT p.project, p.spot_key, p.name, count(*) AS threatened_richness
      FROM ({PLACED_SQL}) p JOIN ({SPOT_SPECIES_ROLLUP_SQL}) r USING (project, spot_key)
      JOIN ({SPECIES_DIM_SQL}) d USING (scientific_name)
      WHERE upper({_strip('d.category')}) IN ('VU', 'VULNERABLE') GROUP BY ALL)
"""

SPOT_RANK_SQL = f"""
SELECT r.scientific_name, r.project, r.spot_key, r.detection_count,
       row_number() OVER (PARTITION BY r.scientific_name
                          ORDER BY r.detection_count DESC, r.project, r.spot_key)::INTEGER AS spot_rank
FROM ({SPOT_SPECIES_ROLLUP_SQL}) r JOIN ({PLACED_SQL}) p USING (project, spot_key)
WHERE r.scientific_name IN (SELECT scientific_name FROM ({PUBLIC_SPECIES_SQL}))
"""

OCCURRENCES_SQL = f"""
SELECT c.project, c.source_file, c.line_no, c.spot_key, regexp_extract({_strip('c.filename')}, '([^/]*)$', 1) AS filename,
       c.scientific_name, c.confidence, c.start_time, c.end_time
FROM ({CLEAN_DETECTIONS_SQL}) c JOIN ({PLACED_SQL}) p USING (project, spot_key)
WHERE regexp_extract({_strip('c.filename')}, '([^/]*)$', 1) <> ''
"""


def oracle_statements_catalogue() -> dict[str, str]:
    return {
        "place_spots": PLACED_SQL,
        "species_dim": SPECIES_DIM_SQL,
        "public_species": PUBLIC_SPECIES_SQL,
        "threatened_spots": THREATENED_SPOTS_SQL,
        "spot_rank": SPOT_RANK_SQL,
        "occurrences": OCCURRENCES_SQL,
    }


# ------------------------------------------------------------------ jobs, recordings, snippets
_PUBLIC_JOBS = f"""(SELECT * FROM (SELECT DISTINCT ON (project, script, job_id) * FROM job_manifests)
                    WHERE project IN ({PUBLIC_PROJECTS_SQL}))"""

JOB_FACTS_SQL = f"""
WITH j AS (SELECT j.*, m.job_order FROM {_PUBLIC_JOBS} j JOIN ({JOB_MANIFEST_SQL}) m USING (project, script, job_id)),
s AS (
  SELECT project, script, job_id, created_at, tasks,
         [lower({_strip('t.status')}) FOR t IN coalesce(tasks, [])] AS st,
         list_filter([t.started_at FOR t IN coalesce(tasks, [])], lambda v: v IS NOT NULL AND v <> '') AS starts,
         list_filter([t.finished_at FOR t IN coalesce(tasks, [])], lambda v: v IS NOT NULL AND v <> '') AS ends
  FROM j)
SELECT project, script, job_id,
       CASE WHEN len(st) = 0 THEN 'completed'
            WHEN list_bool_or([coalesce(x IN ('failed', 'error'), false) FOR x IN st]) THEN 'failed'
            WHEN list_bool_and([coalesce(x IN ('completed', 'success', 'succeeded', 'done'), false) FOR x IN st])
              THEN 'completed'
            ELSE 'running' END AS status,
       TRY_CAST(coalesce(list_min(starts), created_at) AS TIMESTAMPTZ)::TIMESTAMP AS started_at,
       TRY_CAST(list_max(ends) AS TIMESTAMPTZ)::TIMESTAMP AS finished_at
FROM s
"""

PRIMARY_SHARE_SQL = f"""
SELECT project, script, job_id, sh.step, sh.hash, sh.path, sh.expire, sh.has_password FROM (
  SELECT project, script, job_id,
         coalesce(list_filter(hs, lambda x: x.step = script)[1], hs[1]) AS sh
  FROM (SELECT project, script, job_id,
               list_filter(coalesce(shares, []), lambda x: x.hash IS NOT NULL AND {_strip('x.hash')} <> '') AS hs
        FROM {_PUBLIC_JOBS}))
WHERE sh IS NOT NULL
"""

SHARE_URL_SQL = f"""
SELECT j.project, j.script, j.job_id,
       CASE WHEN s.hash IS NULL OR (s.expire <> 0 AND s.expire <= 1767225600) THEN NULL
            ELSE 'https://files.example.org/share/' || s.hash END AS url
FROM {_PUBLIC_JOBS} j LEFT JOIN ({PRIMARY_SHARE_SQL}) s USING (project, script, job_id)
"""

PRIMARY_OUTPUT_SQL = f"""
WITH n AS (
  SELECT project, script, job_id,
         list_filter([regexp_extract(f.path, '([^/]*)$', 1) FOR f IN coalesce(result_files, [])],
                     lambda x: x IS NOT NULL) AS names
  FROM {_PUBLIC_JOBS}),
k AS (
  SELECT *, list_filter(names, lambda x: NOT suffix(x, '.stac.json') AND NOT suffix(lower(x), '.log')
                        AND NOT suffix(lower(x), '.err') AND NOT starts_with(x, '_')) AS keep
  FROM n WHERE len(names) > 0),
c AS (SELECT *, CASE WHEN len(keep) > 0 THEN keep ELSE names END AS cands FROM k),
t AS (
  SELECT *, CASE
      WHEN len(list_filter(cands, lambda x: suffix(lower(x), '.csv'))) > 0
        THEN list_filter(cands, lambda x: suffix(lower(x), '.csv'))
      WHEN len(list_filter(cands, lambda x: NOT (suffix(lower(x), '.png') OR suffix(lower(x), '.jpg')
                                          OR suffix(lower(x), '.jpeg') OR suffix(lower(x), '.svg')))) > 0
        THEN list_filter(cands, lambda x: NOT (suffix(lower(x), '.png') OR suffix(lower(x), '.jpg')
                                         OR suffix(lower(x), '.jpeg') OR suffix(lower(x), '.svg')))
      ELSE cands END AS tier FROM c)
SELECT project, script, job_id,
       list_sort([{{'len': length(x), 'name': x}} FOR x IN tier])[1].name AS primary_name
FROM t
"""

JOB_SPOT_KEYS_SQL = f"""
SELECT DISTINCT project, script, job_id, {_spot_key('s')} AS spot_key
FROM (SELECT project, script, job_id,
             unnest(CASE WHEN len(coalesce(spots, [])) > 0 THEN spots
                         ELSE [a.spot FOR a IN coalesce(audio_spots, [])] END) AS s
      FROM {_PUBLIC_JOBS})
WHERE s IS NOT NULL AND {_spot_key('s')} <> ''
"""

RECORDINGS_SQL = f"""
WITH o AS (
  SELECT c.*, regexp_extract({_strip('c.filename')}, '([^/]*)$', 1) AS fname
  FROM ({CLEAN_DETECTIONS_SQL}) c JOIN ({PLACED_SQL}) p USING (project, spot_key)),
f AS (
  SELECT project, spot_key, fname, count(*) AS detections,
         arg_min({{'d': observation_date}}, (arrived_at, source_file, line_no)).d AS recorded_date,
         arg_min({{'h': hour}}, (arrived_at, source_file, line_no)).h AS hour,
         arg_min({{'a': {_strip('audio_id')}}}, (arrived_at, source_file, line_no)).a AS given_id
  FROM o WHERE fname <> '' GROUP BY ALL),
m AS (
  SELECT project, spot_key, filename, arg_min(duration_s, spot_dir) AS duration_s, arg_min(sample_rate, spot_dir) AS sample_rate
  FROM ({AUDIO_METADATA_SQL}) GROUP BY ALL)
SELECT f.project, f.spot_key, f.fname AS filename,
       CASE WHEN coalesce(given_id, '') <> '' THEN given_id
            ELSE 'aud_' || left(sha256({_strip('f.project')} || chr(0) || f.spot_key || chr(0) || f.fname), 24) END
         AS audio_id,
       'projects/' || f.project || '/' || f.spot_key || '/audio/' || f.fname AS relative_path,
       recorded_date, hour, detections, m.duration_s, m.sample_rate
FROM f LEFT JOIN m ON m.project = f.project AND m.spot_key = f.spot_key AND m.filename = f.fname
"""

MIGRATION_JOIN_SQL = f"""
WITH r AS ({SPOT_SPECIES_ROLLUP_SQL}), v AS ({VERDICTS_SQL})
SELECT r.project, r.spot_key, r.scientific_name,
       coalesce(a.classification, b.classification) AS migration_class,
       CASE WHEN a.species IS NOT NULL THEN a.spot_key WHEN b.species IS NOT NULL THEN '*' END AS verdict_spot,
       CASE WHEN a.species IS NOT NULL THEN map_from_entries(list_filter(
                [{{'k': 'sci', 'v': a.sci}}, {{'k': 'kurtosis', 'v': a.kurtosis}}, {{'k': 'pmr', 'v': a.pmr}}],
                lambda e: e.v IS NOT NULL AND NOT isnan(e.v)))
            WHEN b.species IS NOT NULL THEN map_from_entries(list_filter(
                [{{'k': 'sci', 'v': b.sci}}, {{'k': 'kurtosis', 'v': b.kurtosis}}, {{'k': 'pmr', 'v': b.pmr}}],
                lambda e: e.v IS NOT NULL AND NOT isnan(e.v)))
            ELSE MAP {{}}::MAP(VARCHAR, DOUBLE) END AS metrics
FROM r
LEFT JOIN v a ON a.project = r.project AND a.spot_key = r.spot_key AND a.species = r.common_name
LEFT JOIN v b ON b.project = r.project AND b.spot_key = '*' AND b.species = r.common_name
"""

UNANALYSED_AUDIO_SQL = f"""
SELECT a.project, a.spot_dir, a.filename
FROM (SELECT DISTINCT ON (project, spot_dir, filename) * FROM audio_files) a
WHERE a.project IN ({PUBLIC_PROJECTS_SQL})
  AND NOT EXISTS (SELECT 1 FROM detections d
                  WHERE d.project = a.project
                    AND regexp_extract({_strip('d.filename')}, '([^/]*)$', 1) = a.filename
                    AND {_spot_key('d.spot')} = {_spot_key('a.spot_dir')})
"""

REGISTER_SPOTS_SQL = f"""
WITH v AS ({VALIDATE_SPOTS_SQL}),
r AS (SELECT v.*, s.latitude, s.longitude FROM v JOIN spot_registrations s USING (batch_id, row_no)),
k AS (SELECT *, row_number() OVER (PARTITION BY source_project_id, source_spot_id ORDER BY batch_id, row_no) AS kr
      FROM r WHERE valid),
c AS (SELECT *, first_value(row_no) OVER (PARTITION BY latitude, longitude ORDER BY batch_id, row_no) AS canon
      FROM k WHERE kr = 1)
SELECT batch_id, row_no, 'rejected' AS status, NULL::BIGINT AS canonical_row_no FROM v WHERE NOT valid
UNION ALL SELECT batch_id, row_no, 'conflict', NULL FROM k WHERE kr > 1
UNION ALL SELECT batch_id, row_no, 'created', canon FROM c
"""

COMMON_NAME_MODE_SQL = f"""
WITH c AS ({CLEAN_DETECTIONS_SQL}),
n AS (SELECT project, spot_key, scientific_name, common_name, count(*) AS uses
      FROM c WHERE common_name IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, spot_key, scientific_name
                                                     ORDER BY uses DESC, common_name) AS r FROM n) WHERE r = 1),
keys AS (SELECT DISTINCT project, spot_key, scientific_name FROM c),
var AS (SELECT project, spot_key, scientific_name, count(*) AS variants FROM n GROUP BY ALL)
SELECT k.project, k.spot_key, k.scientific_name, t.common_name, t.uses, coalesce(v.variants, 0) AS variants
FROM keys k LEFT JOIN top t USING (project, spot_key, scientific_name)
LEFT JOIN var v USING (project, spot_key, scientific_name)
"""

DATE_WINDOW_SQL = f"""
WITH d AS (SELECT * FROM ({SPOT_SPECIES_DAILY_SQL})
           WHERE observation_date BETWEEN DATE '2025-04-01' AND DATE '2025-07-31'),
r AS ({SPOT_SPECIES_ROLLUP_SQL}), a AS ({ACTIVITY_RANK_SQL})
SELECT d.project, d.spot_key, d.scientific_name, sum(d.detection_count)::BIGINT AS window_count,
       count(*) AS window_days, min(d.observation_date) AS window_first, max(d.observation_date) AS window_last,
       list_sort(list({{'date': strftime(d.observation_date, '%Y-%m-%d'), 'count': d.detection_count}})) AS window_daily,
       any_value(a.activity_rank) AS activity_rank, any_value(r.maximum_confidence) AS maximum_confidence
FROM d JOIN r USING (project, spot_key, scientific_name) JOIN a USING (project, spot_key, scientific_name)
GROUP BY 1, 2, 3
"""


JOB_OUTPUTS_SQL = f"""
SELECT project, script, job_id, output_dir, [f.path FOR f IN files] AS outputs, len(files)::BIGINT AS output_count,
       coalesce(list_sum([coalesce(f.length, 0) FOR f IN files]), 0)::BIGINT AS output_bytes
FROM (SELECT project, script, job_id, d AS output_dir,
             list_sort(list_filter(coalesce(result_files, []),
                                   lambda f: f.path IS NOT NULL AND starts_with(f.path, d))) AS files
      FROM (SELECT *, CASE WHEN script = 'birdnet' THEN 'work/' ELSE 'results/' END AS d FROM {_PUBLIC_JOBS}))
"""


def oracle_statements_jobs() -> dict[str, str]:
    return {
        "job_outputs": JOB_OUTPUTS_SQL,
        "job_facts": JOB_FACTS_SQL,
        "primary_share": PRIMARY_SHARE_SQL,
        "share_url": SHARE_URL_SQL,
        "primary_output": PRIMARY_OUTPUT_SQL,
        "job_spot_keys": JOB_SPOT_KEYS_SQL,
        "recordings": RECORDINGS_SQL,
        "migration_join": MIGRATION_JOIN_SQL,
        "unanalysed_audio": UNANALYSED_AUDIO_SQL,
        "register_spots": REGISTER_SPOTS_SQL,
        "common_name_mode": COMMON_NAME_MODE_SQL,
        "date_window": DATE_WINDOW_SQL,
    }


# ------------------------------------------------------------------ remaining questions
_PUB_ROLLUP = f"""(SELECT r.* FROM ({SPOT_SPECIES_ROLLUP_SQL}) r JOIN ({PLACED_SQL}) p USING (project, spot_key)
                  WHERE r.scientific_name IN (SELECT scientific_name FROM ({PUBLIC_SPECIES_SQL})))"""

_PUBLIC_OCC = f"""(SELECT * FROM ({OCCURRENCES_SQL})
                   WHERE scientific_name IN (SELECT scientific_name FROM ({PUBLIC_SPECIES_SQL})))"""

SNIPPET_SPECIES_SQL = f"""
WITH u AS (SELECT i.project, i.pos, e.scientific_name AS sci, lower(e.common_name) AS cn
           FROM ({SNIPPET_INDEX_SQL}) i JOIN (SELECT DISTINCT ON (project, pos) * FROM snippet_entries) e
           USING (project, pos) WHERE i.skip_reason IS NULL),
r AS ({SPOT_SPECIES_ROLLUP_SQL}), d AS ({SPECIES_DIM_SQL})
SELECT u.project, u.pos, coalesce(
  (SELECT min(r.scientific_name) FROM r WHERE r.project = u.project AND r.scientific_name = u.sci),
  (SELECT min(r.scientific_name) FROM r WHERE r.project = u.project AND lower(r.common_name) = u.cn),
  (SELECT min(d.scientific_name) FROM d WHERE d.scientific_name = u.sci),
  (SELECT min(d.scientific_name) FROM d WHERE lower(d.common_name) = u.cn)) AS scientific_name
FROM u
"""

SPOT_SNIPPETS_SQL = f"""
WITH s AS ({SNIPPET_SPECIES_SQL}), i AS ({SNIPPET_INDEX_SQL}),
e AS (SELECT DISTINCT ON (project, pos) * FROM snippet_entries),
c AS (SELECT s.project, {_spot_key('e.spot')} AS spot_key, s.scientific_name, s.pos, i.snippet_file, i.confidence,
             e.detection_start, e.detection_end, e.snippet_start, e.snippet_end
      FROM s JOIN i USING (project, pos) JOIN e USING (project, pos)
      WHERE s.scientific_name IS NOT NULL
        AND (s.project, {_spot_key('e.spot')}, s.scientific_name) IN
            (SELECT (project, spot_key, scientific_name) FROM ({SPOT_SPECIES_ROLLUP_SQL})))
SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY project, spot_key, scientific_name
                                                       ORDER BY pos DESC) AS k FROM c) WHERE k = 1
"""

BEST_SNIPPET_SQL = f"""
SELECT scientific_name, project, spot_key, pos, confidence, snippet_file FROM (
  SELECT *, row_number() OVER (PARTITION BY scientific_name ORDER BY confidence DESC, project, pos) AS k
  FROM ({SPOT_SNIPPETS_SQL})) WHERE k = 1
"""

SPOT_RECORDINGS_SQL = f"""
SELECT o.project, o.spot_key, o.filename, any_value(r.recorded_date) AS recorded_date, count(*) AS occurrence_count,
       max(o.confidence) AS max_confidence, min(o.start_time) AS first_start, max(o.end_time) AS last_end
FROM {_PUBLIC_OCC} o JOIN ({RECORDINGS_SQL}) r USING (project, spot_key, filename)
GROUP BY 1, 2, 3
"""

SPECIES_RECORDINGS_SQL = f"""
SELECT scientific_name, project, spot_key, filename, count(*) AS occurrence_count, max(confidence) AS max_confidence,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM {_PUBLIC_OCC} GROUP BY ALL
"""

VISIBLE_RECORDINGS_SQL = f"""
SELECT project, spot_key, filename,
       EXISTS (SELECT 1 FROM {_PUBLIC_OCC} o WHERE o.project = r.project AND o.spot_key = r.spot_key
               AND o.filename = r.filename) AS visible
FROM ({RECORDINGS_SQL}) r
"""

_JOB_SPOTS = f"""
(SELECT k.project, k.script, k.job_id, k.spot_key,
        CASE WHEN count(*) OVER (PARTITION BY k.project, k.script, k.job_id) = 1 THEN k.job_id
             ELSE k.job_id || '#' || k.spot_key END AS row_id,
        f.status, f.started_at, f.finished_at, o.primary_name, u.url
 FROM ({JOB_SPOT_KEYS_SQL}) k JOIN ({PLACED_SQL}) p USING (project, spot_key)
 LEFT JOIN ({JOB_FACTS_SQL}) f USING (project, script, job_id)
 LEFT JOIN ({PRIMARY_OUTPUT_SQL}) o USING (project, script, job_id)
 LEFT JOIN ({SHARE_URL_SQL}) u USING (project, script, job_id))
"""

JOB_SPOTS_SQL = f"SELECT * FROM {_JOB_SPOTS}"

JOB_PROVENANCE_SQL = f"""
SELECT s.project, s.script, s.job_id, s.spot_key, s.row_id, s.status, s.started_at, s.finished_at AS completed_at,
       s.url AS output_url, s.primary_name AS output_file, i.input_label AS input_file,
       list_sort(list(s.spot_key) OVER (PARTITION BY s.project, s.script, s.job_id)) AS spots,
       j.start_date AS date_start, j.end_date AS date_end, i.input_files,
       [p[-1] FOR p IN list_sort([string_split(f.path, '/') FOR f IN coalesce(j.result_files, []) IF f.path IS NOT NULL])] AS outputs,
       len([f FOR f IN coalesce(j.result_files, []) IF f.path IS NOT NULL]) AS output_count
FROM {_JOB_SPOTS} s JOIN {_PUBLIC_JOBS} j USING (project, script, job_id)
JOIN ({JOB_INPUTS_LABEL_SQL}) i USING (project, script, job_id)
"""

SPOT_JOBS_SQL = f"""
SELECT project, spot_key, script, job_id, status, started_at,
       row_number() OVER (PARTITION BY project, spot_key ORDER BY started_at DESC NULLS FIRST, job_id, script)::INTEGER
         AS position
FROM {_JOB_SPOTS}
"""

SPOTS_OVERVIEW_SQL = f"""
WITH s AS (SELECT p.project, p.spot_key, p.name, p.lat, p.lon,
                  (SELECT count(*) FROM {_PUB_ROLLUP} r WHERE r.project = p.project AND r.spot_key = p.spot_key)
                    AS species_count,
                  coalesce((SELECT sum(detection_count) FROM {_PUB_ROLLUP} r
                            WHERE r.project = p.project AND r.spot_key = p.spot_key), 0)::BIGINT AS detection_total,
                  (SELECT count(*) FROM {_JOB_SPOTS} j WHERE j.project = p.project AND j.spot_key = p.spot_key)
                    AS job_count
           FROM ({PLACED_SQL}) p)
SELECT *, row_number() OVER (ORDER BY species_count DESC, project, spot_key)::INTEGER AS rank FROM s
"""

SPOTS_BY_MIGRATION_SQL = f"""
SELECT m.project, m.spot_key, count(*) AS species_matching
FROM ({MIGRATION_JOIN_SQL}) m JOIN {_PUB_ROLLUP} r USING (project, spot_key, scientific_name)
WHERE lower(m.migration_class) = 'resident' GROUP BY ALL
"""

BIRD_INVENTORY_SQL = f"""
SELECT r.project, r.spot_key, r.scientific_name, d.common_name, d.category, r.detection_count,
       row_number() OVER (PARTITION BY r.project, r.spot_key ORDER BY r.detection_count DESC, r.scientific_name)::INTEGER
         AS position
FROM {_PUB_ROLLUP} r LEFT JOIN ({SPECIES_DIM_SQL}) d USING (scientific_name)
"""

SPECIES_SPOT_COUNT_SQL = f"""
SELECT s.scientific_name, count(r.spot_key) AS spot_count, coalesce(sum(r.detection_count), 0)::BIGINT AS detections
FROM ({PUBLIC_SPECIES_SQL}) s LEFT JOIN {_PUB_ROLLUP} r USING (scientific_name) GROUP BY 1
"""

_HOURLY = f"""
(SELECT project, spot_key, scientific_name, h AS hour, count(hour) FILTER (WHERE hour = h) AS count
 FROM ({CLEAN_DETECTIONS_SQL}), range(24) t(h) GROUP BY ALL)
"""

HOURLY_COUNTS_SQL = f"""
SELECT project, spot_key, scientific_name, list(count ORDER BY hour) AS hourly_counts FROM {_HOURLY} GROUP BY ALL
"""

HOUR_HEATMAP_SQL = f"""
WITH top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, spot_key
                                                         ORDER BY detection_count DESC, scientific_name) AS k
                            FROM {_PUB_ROLLUP}) WHERE k <= 20),
h AS (SELECT h.*, max(h.count) OVER (PARTITION BY h.project, h.spot_key, h.scientific_name) AS mx
      FROM {_HOURLY} h JOIN top USING (project, spot_key, scientific_name))
SELECT project, spot_key, scientific_name, hour::INTEGER AS hour, count,
       CASE WHEN mx > 0 THEN count / mx ELSE 0.0 END AS intensity FROM h
"""

DAILY_PAIRS_SQL = f"""
SELECT project, spot_key, scientific_name,
       list_sort(list({{'date': strftime(observation_date, '%Y-%m-%d'), 'count': detection_count}})) AS daily_counts
FROM ({SPOT_SPECIES_DAILY_SQL}) GROUP BY ALL
"""

MONTHLY_COUNTS_SQL = f"""
SELECT project, spot_key, scientific_name, list_sort(list({{'month': month, 'count': n}})) AS monthly_counts
FROM (SELECT project, spot_key, scientific_name, strftime(observation_date, '%Y-%m') AS month,
             sum(detection_count)::BIGINT AS n FROM ({SPOT_SPECIES_DAILY_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

MISSING_AUDIO_SQL = f"""
SELECT r.project, r.spot_key, r.filename FROM ({RECORDINGS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM audio_files a WHERE a.project = r.project AND a.filename = r.filename
                  AND {_spot_key('a.spot_dir')} = r.spot_key)
"""

UNPLACED_SPOTS_SQL = f"""
SELECT s.project, s.spot_key, s.total_detections FROM ({SPOT_ROLLUP_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({PLACED_SQL}) p WHERE p.project = s.project AND p.spot_key = s.spot_key)
"""

COERCE_ROWS_SQL = """
SELECT project, source_file, line_no,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END
         AS observation_date,
       CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence,
       CASE WHEN hour BETWEEN 0 AND 23 THEN hour END AS hour
FROM detections
"""

RESOLVE_CATEGORY_SQL = f"SELECT project, source_file, line_no, category FROM ({CATEGORISED_SQL})"

PRUNE_HIDDEN_PROJECTS_SQL = f"""
WITH known AS (SELECT project FROM detections UNION
               SELECT {_strip('source_project_id')} FROM spot_registrations WHERE source_project_id IS NOT NULL)
SELECT k.project, CASE
    WHEN m.project IS NULL THEN 'missing'
    WHEN NOT (regexp_full_match(m.project, '[A-Za-z0-9_][A-Za-z0-9_.-]{{0,63}}') AND position('..' IN m.project) = 0)
      THEN 'unsafe'
    WHEN m.meta_json IS NOT NULL AND NOT (json_valid(m.meta_json) AND json_type(m.meta_json) = 'OBJECT')
      THEN 'unreadable'
    ELSE 'private' END AS reason
FROM known k LEFT JOIN project_meta m ON m.project = k.project
WHERE k.project <> '' AND k.project NOT IN ({PUBLIC_PROJECTS_SQL})
"""

INGEST_DETECTIONS_SQL = f"""
SELECT project, source_file, line_no, spot_key, observation_date, conf AS confidence, reason IS NULL AS ok, reason
FROM (SELECT *, CASE WHEN spot_key IS NULL OR spot_key IN ('', 'nan', 'none') THEN 'spot'
                     WHEN observation_date IS NULL THEN 'date' WHEN scientific_name IS NULL THEN 'species'
                     WHEN conf IS NULL THEN 'confidence' END AS reason
      FROM ({CATEGORISED_SQL}))
"""


SPOT_MONTHLY_ACTIVITY_SQL = f"""
SELECT d.project, d.spot_key, strftime(d.observation_date, '%Y-%m') AS month,
       sum(d.detection_count)::BIGINT AS detections, count(DISTINCT d.observation_date) AS active_days,
       count(DISTINCT d.scientific_name) AS species
FROM ({SPOT_SPECIES_DAILY_SQL}) d JOIN {_PUB_ROLLUP} r USING (project, spot_key, scientific_name)
GROUP BY ALL
"""

SPECIES_FIRST_RECORDS_SQL = f"""
SELECT project, scientific_name, min(first_detection_date) AS first_detected,
       max(last_detection_date) AS last_detected,
       arg_min(spot_key, (first_detection_date, spot_key)) AS first_spot, count(*) AS spots
FROM {_PUB_ROLLUP} GROUP BY ALL
"""


SPECIES_DOCUMENT_SQL = f"""
SELECT s.scientific_name, s.common_name, s.category, count(r.spot_key) AS spot_count,
       coalesce(sum(r.detection_count), 0)::BIGINT AS detections,
       coalesce(list({{'project': r.project, 'spot_key': r.spot_key, 'detection_count': r.detection_count}}
                     ORDER BY r.detection_count DESC, r.project, r.spot_key)
                FILTER (WHERE r.spot_key IS NOT NULL), []) AS spots
FROM ({PUBLIC_SPECIES_SQL}) s LEFT JOIN {_PUB_ROLLUP} r USING (scientific_name) GROUP BY 1, 2, 3
"""

RECORDING_SPECIES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT r.project, r.spot_key, r.filename, d.common_name, o.scientific_name
  FROM ({SPOT_RECORDINGS_SQL}) r JOIN {_PUBLIC_OCC} o USING (project, spot_key, filename)
  LEFT JOIN ({SPECIES_DIM_SQL}) d ON d.scientific_name = o.scientific_name)
SELECT project, spot_key, filename,
       list({{'common_name': common_name, 'scientific_name': scientific_name}}
            ORDER BY common_name ASC NULLS FIRST, scientific_name ASC NULLS FIRST) AS species
FROM pairs GROUP BY 1, 2, 3
"""

SPOT_HOURLY_SQL = f"""
WITH ph AS (SELECT h.* FROM {_HOURLY} h JOIN {_PUB_ROLLUP} r USING (project, spot_key, scientific_name)),
hh AS (SELECT p.project, p.spot_key, t.i AS hour, coalesce(sum(ph.count), 0)::BIGINT AS n
       FROM ({PLACED_SQL}) p CROSS JOIN range(24) t(i)
       LEFT JOIN ph ON ph.project = p.project AND ph.spot_key = p.spot_key AND ph.hour = t.i
       GROUP BY 1, 2, 3)
SELECT project, spot_key, list(n ORDER BY hour) AS hourly FROM hh GROUP BY 1, 2
"""

TOP_SPECIES_SQL = f"""
SELECT * FROM (SELECT project, spot_key,
                      row_number() OVER (PARTITION BY project, spot_key
                                         ORDER BY detection_count DESC, scientific_name)::INTEGER AS position,
                      scientific_name, detection_count FROM {_PUB_ROLLUP}) WHERE position <= 8
"""

COMPETITION_RANK_SQL = f"""
SELECT project, spot_key, species_count, rank() OVER (ORDER BY species_count DESC)::INTEGER AS competition_rank
FROM (SELECT p.project, p.spot_key, count(r.scientific_name) AS species_count
      FROM ({PLACED_SQL}) p LEFT JOIN {_PUB_ROLLUP} r USING (project, spot_key) GROUP BY 1, 2)
"""

COLOCATED_SPOTS_SQL = f"""
SELECT geo_key, count(*) AS spot_count, list_sort(list(project || '/' || spot_key)) AS spots
FROM ({PLACED_SQL}) GROUP BY geo_key HAVING count(*) >= 2
"""

CLEAN_FILENAME_SQL = f"""
SELECT filename, nullif(regexp_extract({_strip('filename')}, '([^/]*)$', 1), '') AS clean_name
FROM (SELECT DISTINCT filename FROM detections WHERE filename IS NOT NULL)
"""

NORMALISE_SPOT_SQL = f"""
SELECT spot, {_spot_key('spot')} AS spot_key, {_strip('spot')} AS spot_label
FROM (SELECT DISTINCT spot FROM detections WHERE spot IS NOT NULL)
"""

CONFIDENCE_FLOOR_SQL = f"SELECT project, spot_key, confidence_floor, heterogeneous_floor FROM ({SPOT_ROLLUP_SQL})"

AUDIO_ID_SQL = f"SELECT project, spot_key, filename, audio_id FROM ({RECORDINGS_SQL})"

SPOT_DOSSIER_SQL = f"""
SELECT p.project, p.spot_key, s.species_richness, s.total_detections, s.active_days, s.recording_count,
       coalesce((SELECT map_from_entries(list({{'k': i.index_name, 'v': i.value}}))
                 FROM ({SOUNDSCAPE_INDICES_SQL}) i WHERE i.project = p.project AND i.spot_key = p.spot_key),
                MAP {{}}::MAP(VARCHAR, DOUBLE)) AS indices,
       h.hourly,
       coalesce((SELECT list(a.scientific_name ORDER BY a.activity_rank) FROM ({ACTIVITY_RANK_SQL}) a
                 WHERE a.project = p.project AND a.spot_key = p.spot_key AND a.activity_rank <= 8), [])
         AS top_species,
       (SELECT count(*) FROM {_JOB_SPOTS} j WHERE j.project = p.project AND j.spot_key = p.spot_key) AS job_count
FROM ({PLACED_SQL}) p JOIN ({SPOT_ROLLUP_SQL}) s USING (project, spot_key)
JOIN ({SPOT_HOURLY_SQL}) h USING (project, spot_key)
"""


SPECIES_SHOWCASE_SQL = f"""
WITH m AS (SELECT scientific_name, list_sort(list(DISTINCT lower(migration_class))) AS migration_classes
           FROM ({MIGRATION_JOIN_SQL}) JOIN ({PLACED_SQL}) USING (project, spot_key)
           WHERE migration_class IS NOT NULL GROUP BY 1)
SELECT scientific_name, s.common_name, s.category, m.migration_classes, n.spot_count, n.detections,
       b.snippet_file AS best_snippet_file, b.project AS best_project, b.spot_key AS best_spot_key,
       b.confidence AS best_confidence, e.snippet_start AS best_snippet_start, e.snippet_end AS best_snippet_end
FROM ({PUBLIC_SPECIES_SQL}) s JOIN m USING (scientific_name) JOIN ({SPECIES_SPOT_COUNT_SQL}) n USING (scientific_name)
LEFT JOIN ({BEST_SNIPPET_SQL}) b USING (scientific_name)
LEFT JOIN (SELECT DISTINCT ON (project, pos) * FROM snippet_entries) e ON e.project = b.project AND e.pos = b.pos
WHERE list_contains(m.migration_classes, 'migratory')
"""

# Average confidence is left out: on a tie of its last place either value is right.
SPECIES_AT_SPOT_SQL = f"""
WITH w AS (SELECT project, spot_key, scientific_name, sum(detection_count)::BIGINT AS detection_count, count(*) AS active_days,
                  min(observation_date) AS first_detection_date, max(observation_date) AS last_detection_date,
                  list_sort(list({{'date': strftime(observation_date, '%Y-%m-%d'), 'count': detection_count}})) AS daily_counts
           FROM ({SPOT_SPECIES_DAILY_SQL}) WHERE observation_date >= DATE '2025-07-01' GROUP BY ALL)
SELECT project, spot_key, scientific_name, p.name, i.common_name, i.category, w.detection_count, w.active_days,
       w.first_detection_date, w.last_detection_date, w.daily_counts, a.activity_rank, r.maximum_confidence,
       h.hourly_counts, c.monthly_counts, m.migration_class, m.metrics,
       CASE WHEN s.pos IS NOT NULL THEN {{'snippet_file': s.snippet_file, 'confidence': s.confidence,
            'detection_start': s.detection_start, 'detection_end': s.detection_end, 'snippet_start': s.snippet_start,
            'snippet_end': s.snippet_end}} END AS snippet
FROM ({BIRD_INVENTORY_SQL}) i JOIN w USING (project, spot_key, scientific_name)
JOIN ({PLACED_SQL}) p USING (project, spot_key)
JOIN ({SPOT_SPECIES_ROLLUP_SQL}) r USING (project, spot_key, scientific_name)
JOIN ({ACTIVITY_RANK_SQL}) a USING (project, spot_key, scientific_name)
JOIN ({HOURLY_COUNTS_SQL}) h USING (project, spot_key, scientific_name)
JOIN ({MONTHLY_COUNTS_SQL}) c USING (project, spot_key, scientific_name)
JOIN ({MIGRATION_JOIN_SQL}) m USING (project, spot_key, scientific_name)
LEFT JOIN ({SPOT_SNIPPETS_SQL}) s USING (project, spot_key, scientific_name)
"""

_CORRELATIONS = ", ".join(
    f"CASE WHEN count({m}) >= 3 AND min({m}) < max({m}) AND min(n) FILTER ({m} IS NOT NULL) < max(n) FILTER ({m} IS NOT NULL) "
    f"THEN round(corr(n, {m}), 4) END AS {m}_correlation" for m in ("rainfall", "temperature", "humidity", "sunrise"))
WEATHER_CORRELATIONS_SQL = f"""
WITH d AS MATERIALIZED ({SPOT_SPECIES_DAILY_SQL}),
w AS (SELECT project, {_spot_key('spot')} AS spot_key, observation_date,
             avg(rainfall_mm) FILTER (isfinite(rainfall_mm)) AS rainfall,
             avg(temperature_mean_c) FILTER (isfinite(temperature_mean_c)) AS temperature,
             avg(humidity_mean) FILTER (isfinite(humidity_mean)) AS humidity,
             avg(epoch(sunrise_at) - epoch(date_trunc('day', sunrise_at))) AS sunrise
      FROM (SELECT DISTINCT * FROM weather_daily) GROUP BY ALL),
days AS (SELECT * FROM (SELECT DISTINCT project, spot_key, observation_date FROM d) JOIN w USING (project, spot_key, observation_date)),
cells AS (SELECT r.project, r.spot_key, r.scientific_name, days.observation_date, rainfall, temperature, humidity, sunrise,
                 coalesce(d.detection_count, 0) AS n
          FROM (SELECT DISTINCT project, spot_key, scientific_name FROM d) r
          JOIN ({PLACED_SQL}) p USING (project, spot_key)
          LEFT JOIN days USING (project, spot_key)
          LEFT JOIN d ON d.project = r.project AND d.spot_key = r.spot_key AND d.scientific_name = r.scientific_name
                     AND d.observation_date = days.observation_date)
SELECT project, spot_key, scientific_name, count(observation_date) AS days, {_CORRELATIONS}
FROM cells GROUP BY ALL
"""


def oracle_statements_questions() -> dict[str, str]:
    return {
        "species_showcase": SPECIES_SHOWCASE_SQL,
        "species_at_spot": SPECIES_AT_SPOT_SQL,
        "weather_correlations": WEATHER_CORRELATIONS_SQL,
        "species_document": SPECIES_DOCUMENT_SQL,
        "recording_species": RECORDING_SPECIES_SQL,
        "spot_hourly": SPOT_HOURLY_SQL,
        "top_species": TOP_SPECIES_SQL,
        "competition_rank": COMPETITION_RANK_SQL,
        "colocated_spots": COLOCATED_SPOTS_SQL,
        "clean_filename": CLEAN_FILENAME_SQL,
        "normalise_spot": NORMALISE_SPOT_SQL,
        "confidence_floor": CONFIDENCE_FLOOR_SQL,
        "audio_id": AUDIO_ID_SQL,
        "spot_dossier": SPOT_DOSSIER_SQL,
        "spot_monthly_activity": SPOT_MONTHLY_ACTIVITY_SQL,
        "species_first_records": SPECIES_FIRST_RECORDS_SQL,
        "snippet_species": SNIPPET_SPECIES_SQL,
        "spot_snippets": SPOT_SNIPPETS_SQL,
        "best_snippet": BEST_SNIPPET_SQL,
        "spot_recordings": SPOT_RECORDINGS_SQL,
        "species_recordings": SPECIES_RECORDINGS_SQL,
        "visible_recordings": VISIBLE_RECORDINGS_SQL,
        "job_spots": JOB_SPOTS_SQL,
        "publish_job_provenance": JOB_PROVENANCE_SQL,
        "spot_jobs": SPOT_JOBS_SQL,
        "spots_overview": SPOTS_OVERVIEW_SQL,
        "spots_by_migration": SPOTS_BY_MIGRATION_SQL,
        "bird_inventory": BIRD_INVENTORY_SQL,
        "species_spot_count": SPECIES_SPOT_COUNT_SQL,
        "hourly_counts": HOURLY_COUNTS_SQL,
        "hour_heatmap": HOUR_HEATMAP_SQL,
        "daily_pairs": DAILY_PAIRS_SQL,
        "monthly_counts": MONTHLY_COUNTS_SQL,
        "missing_audio": MISSING_AUDIO_SQL,
        "unplaced_spots": UNPLACED_SPOTS_SQL,
        "coerce_rows": COERCE_ROWS_SQL,
        "resolve_category": RESOLVE_CATEGORY_SQL,
        "ingest_detections": INGEST_DETECTIONS_SQL,
    }
