"""Which project folders the catalogue may read, and which it must quarantine or prune.

A project is indexable when its folder name is safe, it is not hidden, and its
project.json parses to an object marking it public. Missing metadata means
private; unparsable metadata is reported so the rest of a pass can continue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import safe_project, strip_ws

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_FALSY_JSON = ("false", "null", '""', "[]", "{}")


def _meta_variant(meta_json: Column) -> Column:
    return F.try_parse_json(meta_json)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: true, non-zero number, non-empty text/list/object."""
    kind = F.schema_of_variant(v)
    as_number = F.try_variant_get(v, "$", "double")
    return (F.when(v.isNull(), F.lit(False))
            .when(kind.rlike(_NUMERIC_TYPE), F.coalesce(as_number != 0, F.lit(False)))
            .otherwise(~F.to_json(v).isin(*_FALSY_JSON)))


def project_status(project_meta: DataFrame) -> DataFrame:
    """Per project folder: safe name, hidden, readable object metadata, public flag."""
    v = _meta_variant(F.col("meta_json"))
    visibility = F.try_variant_get(v, "$.visibility", "string")
    is_public_flag = F.try_variant_get(v, "$.is_public", "variant")
    readable = F.col("meta_json").isNotNull() & _is_object(v)
    public_flag = readable & (_truthy(is_public_flag) | F.coalesce(F.lower(visibility) == "public", F.lit(False)))
    return project_meta.select(
        "project",
        safe_project(F.col("project")).alias("safe"),
        F.col("project").startswith(".").alias("hidden"),
        F.col("meta_json").isNotNull().alias("has_meta"),
        readable.alias("readable"),
        public_flag.alias("public_flag"),
    )


def safe_projects(project_meta: DataFrame) -> DataFrame:
    """Every project folder with whether its name passes the safe-name rule."""
    return project_meta.select("project", safe_project(F.col("project")).alias("safe"))


def public_projects(project_meta: DataFrame) -> DataFrame:
    """Indexable projects: safe, not hidden, readable metadata marking them public."""
    st = project_status(project_meta)
    return st.filter(F.col("safe") & ~F.col("hidden") & F.col("public_flag")).select("project")


def rejected_projects(project_meta: DataFrame) -> DataFrame:
    """Projects whose inputs cannot be used, with a reason; every other project continues."""
    st = project_status(project_meta).filter(~F.col("hidden"))
    reason = (F.when(~F.col("safe"), "unsafe_name")
              .when(F.col("has_meta") & ~F.col("readable"), "unreadable_meta"))
    return st.select("project", reason.alias("reason")).filter(F.col("reason").isNotNull())


def prune_hidden_projects(project_meta: DataFrame, detections: DataFrame,
                          spot_registrations: DataFrame) -> DataFrame:
    """Known catalogue projects that are no longer public, safe or present, with a reason."""
    known = (detections.select("project")
             .unionByName(spot_registrations
                          .select(strip_ws(F.col("source_project_id")).alias("project")))
             .filter(F.col("project") != "")
             .distinct())
    st = project_status(project_meta)
    public = public_projects(project_meta)
    reason = (F.when(F.col("has_meta").isNull(), "missing")
              .when(~F.col("safe"), "unsafe")
              .when(F.col("has_meta") & ~F.col("readable"), "unreadable")
              .otherwise("private"))
    return (known.join(public, "project", "left_anti")
            .join(st, "project", "left")
            .select("project", reason.alias("reason")))
