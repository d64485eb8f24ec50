"""Jobs that fetch and parse the portal catalogues and download the listed resources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.links import resolve_link_column
from milieu.operators.joins import null_safe_semi_join
from milieu.operators.latest import keep_latest
from milieu.operators.ordered import with_row_number
from milieu.runtime import checkpoint, create_single_row
from milieu.sources.archives import PARTIAL_DOWNLOAD_MARKER
from milieu.sources.catalog import (
    FIRST_LOAD_SINCE,
    get_links_since,
    is_excluded,
    parse_cards,
)
from milieu.sources.downloads import download, save_files
from milieu.sources.inputs import SCHEMAS, read_input
from milieu.sources.transport import (
    IS_SUCCESSFUL,
    Transport,
    replay_downloads,
    replay_pages,
)
from milieu.sources.warehouse import Warehouse


def fetch_catalog(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    portals: Sequence[str] = (),
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch each portal's download page, append it to ``catalog_pages`` and count its cards.

    Requests every URL with a stored page, plus the URLs in ``portals``. Failed requests are stored
    with null HTML. A page that suddenly has no cards has probably changed its layout.
    Without a ``transport``, the latest stored pages are replayed.
    """
    schema = SCHEMAS["catalog_pages"]
    table = Warehouse(spark, target_dir).parted("catalog_pages", schema)
    stored_pages = Warehouse(spark, source_dir).table("catalog_pages", schema).read()
    (max_page_id,) = (
        stored_pages.unionByName(table.read()).agg(F.max("page_id")).first()
    )

    extra_urls = create_single_row(spark).select(
        F.explode(F.lit(list(portals)).cast("array<string>"))
    )
    requests = with_row_number(
        stored_pages.select("url").union(extra_urls).distinct(),
        [],
        ["url"],
        "request_no",
    )
    pages = (transport or replay_pages(stored_pages))(requests).select(
        (F.col("request_no") + (max_page_id or 0)).alias("page_id"),
        "url",
        F.col("finished_at").alias("fetched_at"),
        F.expr(f"IF({IS_SUCCESSFUL}, make_valid_utf8(string(content)), NULL)").alias(
            "html"
        ),
    )
    part = table.next_part()
    table.write_part(pages, part)

    fetched_pages = table.read([part])
    card_counts = parse_cards(fetched_pages).groupBy("page_id").count()
    return fetched_pages.join(card_counts, "page_id", "left").selectExpr(
        "page_id",
        "url",
        "IF(html IS NULL, 'failed', 'fetched') AS outcome",
        "coalesce(count, 0) AS cards",
    )


def catalog_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract every resource card from the stored pages, with its title, date and link."""
    return parse_cards(read_input(spark, source_dir, "catalog_pages")).drop("page_url")


def get_links_to_fetch(
    spark: SparkSession, source_dir: str, since: datetime | str
) -> DataFrame:
    """Return the ``fresh_resources`` rows with the ``page_url`` used to resolve relative links."""
    return get_links_since(
        parse_cards(read_input(spark, source_dir, "catalog_pages")), since
    )


def fresh_resources(
    spark: SparkSession, source_dir: str, *, since: datetime | str = FIRST_LOAD_SINCE
) -> DataFrame:
    """Select the download links updated after ``since``, excluding extracts and notices."""
    return get_links_to_fetch(spark, source_dir, since).drop("page_url")


def build_replay_transport(spark: SparkSession, source_dir: str) -> Transport:
    """Build a transport that replays downloads from the source folder's ``water_archives``."""
    return replay_downloads(read_input(spark, source_dir, "water_archives"))


def fetch_archives(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    since: datetime | str = FIRST_LOAD_SINCE,
    transport: Transport | None = None,
) -> DataFrame:
    """Download every fresh link into the target's ``downloads`` folder and return a manifest.

    Response bodies are saved unmodified, and a failed download does not stop the others.
    Without a ``transport``, the stored downloads are replayed.
    """
    warehouse = Warehouse(spark, target_dir)
    links = get_links_to_fetch(spark, source_dir, since).select("href", "page_url")
    files = download(links, transport or build_replay_transport(spark, source_dir))
    manifest = save_files(files, warehouse.folder("downloads"))
    return warehouse.replace("download_manifest", manifest)


def _get_listed_links(pages: DataFrame) -> DataFrame:
    """Aggregate card metadata by resolved link, using each portal's latest page that has cards."""
    cards = parse_cards(pages).withColumn("unwanted", is_excluded())
    cards = checkpoint(cards.drop("title", "card_text"))
    latest_pages = cards.groupBy("page_url").agg(F.max("page_id").alias("page_id"))
    return (
        null_safe_semi_join(cards, latest_pages, ["page_url", "page_id"])
        .withColumn("href", F.regexp_replace("href", r"(?U)\A\s++|(?<!\s)\s++\z", ""))
        .filter("href != ''")
        .withColumn("link", resolve_link_column(F.col("href"), F.col("page_url")))
        .groupBy("link")
        .agg(
            F.count("*").alias("cards"),
            F.max("updated").alias("updated"),
            F.every("unwanted").alias("excluded"),
        )
    )


def catalog_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the catalogue with the downloads to find missing, failed, outdated or unlisted ones.

    Links are resolved as a browser would resolve them, so relative links match their downloads.
    Each link's state is based on its latest update date and latest download. The remaining
    states are excluded, undated and current.
    """
    downloads = (
        read_input(spark, source_dir, "water_archives")
        .dropna(subset="url")
        .withColumn(
            "failed",
            F.isnull("zip_bytes")
            | F.col("file_name").contains(PARTIAL_DOWNLOAD_MARKER),
        )
        .select("url", "archive_id", "downloaded_at", "failed")
    )
    resolved_downloads = keep_latest(downloads, ["url"], ["archive_id"]).withColumn(
        "link", resolve_link_column(F.col("url"), F.lit(None))
    )
    state_expr = """CASE WHEN cards IS NULL THEN 'unlisted' WHEN excluded THEN 'excluded'
                    WHEN url IS NULL THEN 'missing' WHEN failed THEN 'failed'
                    WHEN updated IS NULL THEN 'undated'
                    WHEN CAST(updated AS TIMESTAMP_NTZ) > downloaded_at THEN 'outdated'
                    ELSE 'current' END AS state"""
    return (
        _get_listed_links(read_input(spark, source_dir, "catalog_pages"))
        .join(keep_latest(resolved_downloads, ["link"], ["archive_id"]), "link", "full")
        .selectExpr(
            "link", "coalesce(cards, 0) AS cards", "updated", "archive_id", state_expr
        )
    )
