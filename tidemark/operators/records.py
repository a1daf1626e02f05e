"""Kafka-shaped records: identity and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A record is identified by its position; redelivered copies share it.
RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position; redelivered copies collapse to one.

    Select the columns a job needs first: only those are shuffled. Map-side partial
    aggregation collapses copies that meet in the same task before the shuffle.
    """
    return records.dropDuplicates(RECORD_KEY)


def first_records(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct records by (ts, topic, partition, offset), all columns.

    Only the position and time of each record take part in the de-duplication and
    the top-n; the ``n`` winners (a size fixed by ``n``) are then broadcast to pick
    their full rows out of the log without shuffling the payloads.
    """
    order = [F.col("ts").asc(), F.col("topic").asc(), F.col("partition").asc(), F.col("offset").asc()]
    keys = records.select("ts", *RECORD_KEY).dropDuplicates(RECORD_KEY).orderBy(*order).limit(n)
    picked = records.join(F.broadcast(keys), RECORD_KEY + ["ts"], "left_semi")
    return distinct_records(picked).orderBy(*order)
