"""Reporting for rows that a job skips: persist them all and log a summary."""

import logging
import uuid

from pyspark.sql import DataFrame

from tickloom.sources.scratch import get_checkpoint_dir

log = logging.getLogger("tickloom")

MAX_LOGGED_EXAMPLES = 20


def report_invalid_rows(
    invalid_df: DataFrame, reason: str, root: str | None = None
) -> None:
    """Write invalid rows, if any, to a new table and log the count, path and a few examples.

    The table is written under ``<root>/reports``; ``root`` defaults to the checkpoint directory.
    """
    examples = invalid_df.orderBy(*invalid_df.columns).take(MAX_LOGGED_EXAMPLES)
    if examples:
        spark = invalid_df.sparkSession
        report_name = "-".join(reason.lower().split())
        path = f"{root or get_checkpoint_dir(spark)}/reports/{report_name}/{uuid.uuid4().hex}"
        invalid_df.write.parquet(path)
        count = spark.read.schema(invalid_df.schema).parquet(path).count()
        formatted_examples = (
            " ".join([str(key), *(f"({detail})" for detail in details)])
            for key, *details in examples
        )
        log.warning(
            "%s: %s; %d in all, listed in %s",
            reason,
            ", ".join(formatted_examples),
            count,
            path,
        )
