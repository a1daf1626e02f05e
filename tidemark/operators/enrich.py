"""Enrichment through an external client opened once per partition.

The client sees each distinct key once: keys are de-duplicated with a shuffle
(partially aggregated on the map side), each partition of distinct keys opens one
client, sends it Arrow batches, closes it in a ``finally`` block, and the answers
are joined back to every row. A hot key is therefore resolved once, and the join
back is an equi-join that AQE can split when one key holds many rows.

Clients are supplied as zero-argument factories. A factory and the client it
returns must be picklable by value (defined inside a function), so executors need
nothing but pandas to run them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_distinct_keys(df: DataFrame, keys: list[str], client_factory: Callable[[], object],
                         answer_schema: str) -> DataFrame:
    """Left-join ``df`` with the answers of a per-partition client for its distinct keys.

    The client is called as ``client(pdf)`` with a pandas DataFrame of key columns and
    must return a pandas DataFrame with the key columns plus the answer columns of
    ``answer_schema`` (DDL of keys and answers); it is closed with ``client.close()``.
    Rows with a null key get null answers.
    """
    distinct = df.select(*keys).where(_all_not_null(keys)).distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            for pdf in batches:
                yield client(pdf)
        finally:
            client.close()

    answers = distinct.mapInPandas(run, answer_schema)
    return df.join(answers, keys, "left")


def _all_not_null(keys: list[str]):
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def box_region_client_factory(boxes: list[tuple[int, str, str, float, float, float, float]],
                              lon: str = "longitude", lat: str = "latitude") -> Callable[[], object]:
    """A stand-in geocoding client over region boxes (region_id, province, city, min_lon,
    min_lat, max_lon, max_lat): half-open containment, smallest region_id wins."""
    ordered = sorted(boxes)

    def factory() -> object:
        import numpy as np

        ids = np.array([b[0] for b in ordered])
        names = [(b[1], b[2]) for b in ordered]
        bounds = np.array([b[3:7] for b in ordered], dtype="float64").reshape(-1, 4)

        class Client:
            def __call__(self, pdf: pd.DataFrame) -> pd.DataFrame:
                x = pdf[lon].to_numpy(dtype="float64")[:, None]
                y = pdf[lat].to_numpy(dtype="float64")[:, None]
                inside = ((bounds[:, 0] <= x) & (x < bounds[:, 2]) & (bounds[:, 1] <= y) & (y < bounds[:, 3]))
                has = inside.any(axis=1) if len(ids) else np.zeros(len(pdf), dtype=bool)
                first = inside.argmax(axis=1) if len(ids) else np.zeros(len(pdf), dtype=int)
                out = pdf[[lon, lat]].copy()
                out["province"] = [names[i][0] if h else None for i, h in zip(first, has)]
                out["city"] = [names[i][1] if h else None for i, h in zip(first, has)]
                return out

            def close(self) -> None:
                pass

        return Client()

    return factory
