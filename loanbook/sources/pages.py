"""Extract the latest release from snapshots of the publisher's download page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Matches a quarterly archive link. Captures the quarter (e.g. 2024Q2), which sorts chronologically as a string.
RELEASE_LINK_PATTERN = r"download\.php\?f=historical_data_([0-9]{4}Q[0-9])"


def with_latest_release(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its release link count and the year and quarter of the latest release."""
    releases = F.regexp_extract_all("html", F.lit(RELEASE_LINK_PATTERN), 1)
    latest_release = F.array_max("linked")
    return (
        pages.withColumn("linked", releases)
        .withColumns(
            {
                "links": F.coalesce(F.array_size("linked"), F.lit(0)),
                "release_year": F.substring(latest_release, 1, 4).cast("int"),
                "release_quarter": F.substring(latest_release, 6, 1).cast("int"),
            }
        )
        .drop("html", "linked")
    )
