"""All pre-load checks of a feed batch in one pass over the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricestar.plans.load import missing_required_columns, stage_batch, validation_counts

# (check, whether a failure blocks the load)
CHECKS = (
    ("required_columns", True),
    ("invalid_dates", True),
    ("invalid_prices", True),
    ("incomplete_rows", False),
    ("repeated_rows", False),
)


def validate_feed(feed: DataFrame) -> DataFrame:
    """One row per check: failures, whether it passed, and whether it blocks a load.

    The raw batch is scanned once: staging observes the read and complete
    counts, and the stored staging table gives the rest.  Incomplete and
    repeated rows are handled by cleaning, so they do not block a load.  When a
    required column is missing, the later checks are not run and report 0.
    """
    spark = feed.sparkSession
    missing = missing_required_columns(feed.columns)
    failures = dict.fromkeys((name for name, _ in CHECKS), 0)
    failures["required_columns"] = len(missing)
    if not missing:
        batch = stage_batch(feed)
        counts = validation_counts(batch.staged)
        failures["invalid_dates"] = counts["invalid_dates"]
        failures["invalid_prices"] = counts["invalid_prices"]
        failures["incomplete_rows"] = batch.rows_read - batch.rows_complete
        failures["repeated_rows"] = batch.rows_complete - counts["rows_staged"]
    rows = [(name, failures[name], failures[name] == 0, blocks) for name, blocks in CHECKS]
    return spark.createDataFrame(rows, "check_name string, failures bigint, passed boolean, blocks boolean")
