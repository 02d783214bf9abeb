"""Link complaints to projects by builder and project name, since complaints have no project ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct, trim, when, zeroifnull

from brickwatch.functions.housing import builder_key
from brickwatch.operators.relational import lookup


def link_complaints(complaints: DataFrame, projects: DataFrame) -> DataFrame:
    """Return one row per complaint, linked to a project if exactly one matches on both names.

    Builder and project names are trimmed and lowercased to form the join keys; nulls never match.
    Projects are aggregated to one row per key first, so duplicate names cannot fan out the join.
    """
    join_keys = {
        "builder_key": builder_key(),
        "project_key": lower(trim("project_name")),
    }
    keyed_projects = projects.withColumns(join_keys)
    candidates = keyed_projects.groupBy(*join_keys).agg(
        count("*").alias("candidates"),
        F.min(struct("project_id", "district")).alias("first"),
    )
    known_builders = keyed_projects.select(
        "builder_key", lit(True).alias("is_known")
    ).distinct()

    match_count = zeroifnull("candidates")
    link_status = (
        when(match_count == 1, "linked")
        .when(match_count > 1, "ambiguous")
        .when(col("is_known"), "unknown_project")
        .otherwise("unknown_builder")
    )
    matched_project = when(match_count == 1, col("first"))
    return (
        complaints.withColumns(join_keys)
        .transform(lookup, candidates, list(join_keys))
        .transform(lookup, known_builders, ["builder_key"])
        .select(
            "complaint_id",
            *(matched_project[name].alias(name) for name in ("project_id", "district")),
            match_count.alias("candidate_projects"),
            link_status.alias("link_status"),
        )
    )
