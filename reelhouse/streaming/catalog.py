"""The catalog itself, kept current while provider responses stream in.

The four response logs are reduced to the latest successful response per
request, whatever order they arrive in.  What is rated and which listed films
belong to the catalog follows from that state and the starting catalog alone,
so a film accepted early leaves again when a later response displaces it, and
batching, order and restarts make no difference.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.refresh import Catalog, ProviderLogs, enrich_catalog
from reelhouse.schemas import CREDIT_RESPONSES, DETAIL_RESPONSES, LISTING_RESPONSES, SEARCH_RESPONSES
from reelhouse.sources import provider, storage
from reelhouse.streaming.logs import read_latest, stream_latest_responses

#: Per log: its schema, what identifies a request, and what a response holds.
LOGS = {
    "search": (SEARCH_RESPONSES, provider.SEARCH_KEY, ["results"]),
    "listing": (LISTING_RESPONSES, provider.LISTING_KEY, ["results"]),
    "details": (DETAIL_RESPONSES, provider.REQUEST_KEY, ["body"]),
    "credits": (CREDIT_RESPONSES, provider.REQUEST_KEY, ["body"]),
}


def live_catalog(
    spark: SparkSession,
    cat: Catalog,
    log_paths: dict[str, str],
    out_dir: str,
    inputs: Iterable[str] = (),
    files_per_batch: int | None = None,
) -> tuple[DataFrame, str]:
    """Take in all responses that have arrived and write the catalog that they give.

    ``log_paths`` names the folder or pattern of each log in :data:`LOGS`.
    ``cat`` is the starting catalog and must stay the same from run to run.
    Stream positions and state live in ``out_dir``; a stopped run goes on where
    it was.  Returns the movies rows with their origin, and the new version's
    folder, which holds both tables.
    """
    storage.refuse_overlap(out_dir, inputs)
    latest = {}
    for name, (schema, key, payload) in LOGS.items():
        folder = f"{out_dir}/{name}"
        stream_latest_responses(spark, log_paths[name], schema, key, payload, folder, files_per_batch)
        latest[name] = read_latest(spark, folder, key, schema)
    version = f"{out_dir}/catalog/{uuid.uuid4().hex}"
    return enrich_catalog(spark, cat, ProviderLogs(**latest), version, inputs), version
