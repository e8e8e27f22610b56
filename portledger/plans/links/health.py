"""Link health reports built from a link checker's saved fetches. This module makes no HTTP requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, substring_index, when

from portledger.operators.graphs import resolve_chains
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import get_latest_per_key
from portledger.operators.shaping import union_by_name
from portledger.plans.links import extraction
from portledger.session import run_concurrently
from portledger.sources.exports import write_csv
from portledger.workspace import materialize

# Sentinel status code for a request that received no response.
NO_RESPONSE_STATUS = 666
# Maximum number of redirects an HTTP client follows.
MAX_REDIRECTS = 10


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return `page_url`, `url` and `html` for each URL whose latest fetch stored the HTML."""
    latest_fetch_ids = (
        fetches.groupBy("url")
        .agg(F.max("fetch_id").alias("fetch_id"))
        .select("fetch_id")
    )
    pages = fetches.where(col("html").isNotNull()).join(
        latest_fetch_ids, "fetch_id", "left_semi"
    )
    return pages.select(col("url").alias("page_url"), "url", "html")


def _get_latest_responses(fetches: DataFrame) -> DataFrame:
    responses = fetches.select(
        "url", "fetch_id", "status", "redir", "content_type", "error"
    )
    return materialize(
        get_latest_per_key(responses, ["url"], ["fetch_id"])
        .drop("fetch_id")
        .fillna({"status": NO_RESPONSE_STATUS})
    )


def _resolve_redirect_chains(responses: DataFrame, max_hops: int | None) -> DataFrame:
    """Return each redirecting `url` with its `final_url`, `hops` and the saved response for the final URL."""
    redirects = (
        responses.where(col("redir").isNotNull())
        .select("url", "redir")
        .toDF("node", "next")
    )
    final_responses = (
        responses.where(col("redir").isNull())
        .drop("redir")
        .withColumnRenamed("url", "final_url")
    )
    return lookup_join(
        resolve_chains(redirects, max_hops).toDF("url", "final_url", "hops"),
        final_responses,
        "final_url",
    )


def classify_redirects(fetches: DataFrame) -> DataFrame:
    """Classify each redirect chain as `resolved`, `unfetched` (the final URL was never fetched) or `loop`."""
    outcome = (
        when(col("final_url").isNull(), "loop")
        .when(col("status").isNull(), "unfetched")
        .otherwise("resolved")
    )
    chains = _resolve_redirect_chains(_get_latest_responses(fetches), None)
    return chains.select(
        "url", outcome.alias("outcome"), "final_url", col("hops").cast("int"), "status"
    )


def audit_links(fetches: DataFrame) -> DataFrame:
    """Return each audited page's links that have a `target` attribute, with the response after following redirects."""
    responses = _get_latest_responses(fetches)
    redirected = _resolve_redirect_chains(responses, MAX_REDIRECTS).select(
        "url",
        when(col("final_url").isNull(), NO_RESPONSE_STATUS)
        .otherwise(col("status"))
        .alias("status"),
        when(col("status").isNotNull(), col("final_url")).alias("redir"),
        "content_type",
        "error",
    )
    results = union_by_name(
        [responses.where(col("redir").isNull()), materialize(redirected)]
    )
    links = materialize(
        extraction.links(get_current_pages(fetches), "page_url", require_target=True)
    )
    requests = links.withColumn("requested", substring_index("url", "#", 1))
    return lookup_join(
        requests, results.withColumnRenamed("url", "requested"), "requested"
    ).drop("requested")


def _order_by_status_desc() -> Column:
    return desc_nulls_last("status")


def sort_by_status_desc(audited_links: DataFrame) -> DataFrame:
    """Sort audited links by descending status, then URL. Links that were never fetched come last."""
    return audited_links.orderBy(_order_by_status_desc(), "url", "page_url")


def count_by_status(audited_links: DataFrame) -> DataFrame:
    """Count audited `links` per status."""
    return (
        audited_links.groupBy("status")
        .agg(count("*").alias("links"))
        .orderBy(_order_by_status_desc())
    )


def write_audit(audited_links: DataFrame, path: str) -> None:
    """Write the links to `path/links` and their counts to `path/statuses`, both as CSV."""
    run_concurrently(
        audited_links.sparkSession,
        [
            lambda: write_csv(sort_by_status_desc(audited_links), f"{path}/links"),
            lambda: write_csv(count_by_status(audited_links), f"{path}/statuses"),
        ],
    )
