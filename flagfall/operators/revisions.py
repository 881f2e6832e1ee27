"""Resolve the latest revision of each game, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def recency(timestamp_col: str = "revised_at", id_col: str = "revision_id") -> Column:
    """Return the sort key for a site's revisions: timestamp, with the id as tiebreaker."""
    return F.struct(timestamp_col, id_col)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each site.

    Partial aggregation drops duplicate and superseded revisions before the shuffle.
    """
    return (
        revisions.groupBy("site")
        .agg(F.max_by(F.struct(*revisions.columns), recency()).alias("deciding"))
        .select("deciding.*")
    )


def is_upsert() -> Column:
    """Return whether a revision is an upsert rather than a delete."""
    return F.col("change_type") == "upsert"
