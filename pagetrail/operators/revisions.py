"""Article revisions, applied in order of ``edited_at``, then ``revision_id``, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, struct

from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.ranking import forward_fill, first_per_group, with_lag_lead

# An article's current version. Deletions are kept as tombstones so a late-arriving older edit cannot undo them.
VERSION_SCHEMA = "id string, text string, title string, revision_id bigint, edited_at timestamp, deleted boolean"
VERSION_COLUMNS = ("id", "text", "title", "revision_id", "edited_at", "deleted")


def initial_versions(articles: DataFrame) -> DataFrame:
    """Convert silver articles to unrevised versions, deduplicating by id to keep the greatest text, then title."""
    deduplicated = first_per_group(articles, ["id"], [desc("text"), desc("title")])
    return deduplicated.selectExpr(
        "id",
        "text",
        "title",
        "bigint(NULL) AS revision_id",
        "timestamp(NULL) AS edited_at",
        "false AS deleted",
    )


def latest_versions(revisions: DataFrame) -> DataFrame:
    """Return the latest cleaned revision of each page."""
    versions = revisions.select(*VERSION_COLUMNS)
    return first_per_group(versions, ["id"], [desc("edited_at"), desc("revision_id")])


def get_newer_versions(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return incoming versions that are newer than the current ones, each with the version it ``replaces``."""
    existing = current.select("id", struct(*VERSION_COLUMNS).alias("replaces"))
    return incoming.join(existing, "id", "left").filter("""
        replaces.edited_at IS NULL OR edited_at > replaces.edited_at
        OR (edited_at = replaces.edited_at AND revision_id > replaces.revision_id)
    """)


def length_history(revisions: DataFrame) -> DataFrame:
    """Return each cleaned edit's validity interval, text length and length change from the previous version."""
    lengths = revisions.selectExpr(
        "revision_id",
        "id",
        "edited_at",
        "if(deleted, NULL, length(text)) AS text_length",
    ).distinct()
    timeline = with_lag_lead(
        lengths, "id", ["edited_at", "revision_id"], ["edited_at", "text_length"]
    )
    return timeline.filter("text_length IS NOT NULL").selectExpr(
        "revision_id",
        "id",
        "edited_at AS valid_from",
        "after.edited_at AS valid_to",
        "text_length",
        "text_length - before.text_length AS length_change",
    )


def clicks_by_revision(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Aggregate reports and clicks by the cleaned revision that was current at each report's ``counted_at``.

    Reports that predate all revisions of their page get a null ``revision_id``. The as-of join unions reports
    and revisions into one timeline per page, which avoids a Cartesian product of the two for hot pages.
    """
    versions = revisions.selectExpr(
        "id", "edited_at AS at", "revision_id", "deleted"
    ).distinct()
    state = "if(deleted, 'deleted', 'edited') AS state"
    changes = versions.selectExpr(
        "*", "false AS is_report", f"struct(revision_id, {state}) AS version"
    ).drop("deleted")
    grouped = (
        filter_edges_with_clicks(reports)
        .dropna(subset="counted_at")
        .groupBy("curr_id", "counted_at")
    )
    counts = grouped.agg(count("*"), F.sum("clicks"), lit(True)).toDF(
        "id", "at", "reports", "clicks", "is_report"
    )
    timeline = changes.unionByName(counts, allowMissingColumns=True)
    attributed = forward_fill(
        timeline, "id", ["at", "is_report", "revision_id"], "version"
    )
    return attributed.groupBy(
        "id",
        "version.revision_id",
        expr("coalesce(version.state, 'unrevised') AS state"),
    ).agg(
        expr("coalesce(sum(reports), 0) AS report_count"),
        expr("coalesce(sum(clicks), 0) AS total_clicks"),
    )
