"""Main-text extraction with a wrapper per host, inferred from all of the host's pages.

Each task aligns its input pages into partial wrappers, so inference shuffles no HTML. The partial
wrappers are merged by host and salt, then by host. This handles skew: a host with a third of all
pages is spread across all tasks and reaches the final merge as a few small rows.

Terms that recur on a host are never dropped. Names unique to one page would make a wrapper grow
with every page, so each term's page count is computed across the whole host before merging.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.llm.html_article import extract_article_blocks
from wattpath.llm.html_tree import parse_page
from wattpath.llm.html_wrappers import Term
from wattpath.llm.rows import unpacked
from wattpath.llm.tasks import configure_executors, sanitize_text
from wattpath.workspace import measured, stage

# Above this size, a host's wrapper drops single-page terms; extraction infers them from the page.
MAX_TERMS = 512
MAX_BROADCAST_BYTES = 32 << 20

_HOSTS_IN_MEMORY = 256
# A task flushes its partial wrappers, unpruned, at these per-wrapper and total term counts.
_TERMS_IN_PART = 4096
_TERMS_IN_MEMORY = 1 << 17
_SALTS = 32
_PARTS = "host string, wrapper string, terms array<struct<path: long, n_pages: long>>"
_WRAPPERS = "host string, n_pages long, expression string, wrapper string"

Batches = Iterator[pa.RecordBatch]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a wrapper for each host from the ``url`` and full ``html`` of all its pages.

    Pages with no host or no HTML are skipped. Pages are not deduplicated.

    Returns:
        ``host``, ``n_pages``, the human-readable ``expression`` and the ``wrapper`` as JSON.
    """
    configure_executors()
    host_pages = pages.select(
        _extract_host(F.col("url")), sanitize_text(F.col("html"))
    ).toDF("host", "html")
    parts = host_pages.filter("host IS NOT NULL AND html != ''").mapInArrow(
        _align_pages, _PARTS
    )
    parts = parts.withColumn("salt", F.spark_partition_id() % _SALTS)
    parts = stage(parts.withColumn("part", F.monotonically_increasing_id()))
    wrappers = parts.join(_find_rare_paths(parts), "part", "left")
    for partition_keys, extra_cols in ((["host", "salt"], ["rare"]), (["host"], [])):
        partitioned = wrappers.repartition(*partition_keys).select(
            "host", "wrapper", *extra_cols
        )
        wrappers = partitioned.sortWithinPartitions("host", "wrapper").mapInArrow(
            _merge, _WRAPPERS
        )
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``text`` column with each page's article, extracted using its host's wrapper.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. The text is empty if the HTML is null or contains no article. A page whose
    ``url`` is null or has no wrapper falls back to a single-page wrapper. Malformed markup is
    repaired, and nothing is truncated. Each input row yields one output row; an existing ``text``
    column is replaced.
    """
    configure_executors()
    n_bytes = F.sum(F.octet_length("wrapper") + F.octet_length("host")).alias("n_bytes")
    wrappers, metrics = measured(stage, wrappers.select("host", "wrapper"), n_bytes)
    # Above the threshold, use a shuffle join; adaptive query execution splits skewed hosts.
    if (metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)
    host_pages = pages.select(
        F.struct("*").alias("row"), _extract_host(F.col("url")).alias("host")
    )
    text = F.arrow_udf(_extract_articles, "string")(
        sanitize_text(F.col("row.html")), "wrapper"
    )
    return unpacked(host_pages.join(wrappers, "host", "left"), text=text)


def _extract_host(url: Column) -> Column:
    host = F.regexp_extract(
        url, r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _find_rare_paths(parts: DataFrame) -> DataFrame:
    """Return the single-page paths in each ``part``, for hosts with over ``MAX_TERMS`` terms."""
    support = (
        parts.select("host", "part", F.inline("terms"))
        .groupBy("host", "path")
        .agg(F.sum("n_pages").alias("n_pages"), F.min("part").alias("part"))
    )
    large_hosts = support.groupBy("host").count().filter(F.col("count") > MAX_TERMS)
    paths = F.collect_list("path").alias("rare")
    rare_paths = support.filter("n_pages = 1").groupBy("host", "part").agg(paths)
    return rare_paths.join(large_hosts, "host", "left_semi").drop("host")


def _align_pages(batches: Batches) -> Batches:
    """Align each host's pages in bounded memory. A host may produce several partial wrappers."""
    wrappers: dict[str, Term] = {}
    term_counts: dict[str, int] = {}
    for host, html in _iter_rows(batches):
        page_wrapper = Term.of(parse_page(html))
        if wrappers.setdefault(host, page_wrapper) is not page_wrapper:
            wrappers[host].absorb(page_wrapper)
        term_counts[host] = sum(1 for _ in wrappers[host].walk())
        if term_counts[host] >= _TERMS_IN_PART:
            yield _serialize_wrappers({host: wrappers.pop(host)})
            del term_counts[host]
        elif (
            len(wrappers) > _HOSTS_IN_MEMORY
            or sum(term_counts.values()) >= _TERMS_IN_MEMORY
        ):
            yield _serialize_wrappers(wrappers)
            wrappers, term_counts = {}, {}
    if wrappers:
        yield _serialize_wrappers(wrappers)


def _serialize_wrappers(wrappers: dict[str, Term]) -> pa.RecordBatch:
    terms = [
        [(path, term.n_pages) for path, term in wrapper.paths()]
        for wrapper in wrappers.values()
    ]
    support_type = pa.struct({"path": pa.int64(), "n_pages": pa.int64()})
    return pa.record_batch(
        {
            "host": list(wrappers),
            "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
            "terms": pa.array(terms, pa.list_(support_type)),
        }
    )


def _merge(batches: Batches) -> Batches:
    """Merge partial wrappers into one wrapper per host. Rows must be sorted by host."""
    for host, rows in groupby(_iter_rows(batches), itemgetter(0)):
        partial_wrappers = (_deserialize_wrapper(*row[1:]) for row in rows)
        wrapper = next(partial_wrappers)
        for partial_wrapper in partial_wrappers:
            wrapper.absorb(partial_wrapper)
        yield pa.record_batch(
            {
                "host": [host],
                "n_pages": [wrapper.n_pages],
                "expression": [wrapper.expression()],
                "wrapper": [wrapper.to_json()],
            }
        )


def _deserialize_wrapper(text: str, rare: list[int] | None = None) -> Term:
    wrapper = Term.from_json(text)
    if rare:
        wrapper.forget_rare_terms(among=set(rare))
    return wrapper


def _extract_articles(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(_HOSTS_IN_MEMORY)(
        lambda text: text and Term.from_json(text)
    )
    articles = (
        "\n".join(
            extract_article_blocks(
                parse_page(page.as_py()), load_wrapper(wrapper.as_py())
            )
        )
        for page, wrapper in zip(pages, wrappers)
    )
    return pa.array(articles, pa.string())


def _iter_rows(batches: Batches) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
