"""Tests for catalog parsing, archive ingestion and water table loads."""

import hashlib
import re
from datetime import date
from pathlib import Path
from urllib.parse import urljoin

import pytest

from milieu import jobs
from milieu.functions.links import resolve_link
from milieu.models import water
from milieu.plans.water.archives import RELEASE_COLUMNS
from milieu.sources import archives as archive_reader
from milieu.sources import paths
from milieu.sources.transport import HttpTransport, HttpResponse
from milieu.sources.warehouse import MultipartTable
from tests import awkward, brute_force
from tests.builders import (
    make_archive_row,
    card,
    make_page,
    make_sample_archive,
    make_zip,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    append_input_file,
    read_input_rows,
    read_warehouse_table,
    collect_sorted_tuples,
    write_inputs,
)

WATER_CSV_LINE = "0001,001,AVRONE,2025-01-01,ok,C,C,C,C"


def get_latest_downloads(source_dir, links_df):
    sorted_archives = sorted(
        read_input_rows(source_dir, "water_archives"), key=lambda row: row["archive_id"]
    )
    latest_by_url = {row["url"]: row for row in sorted_archives}
    return {
        href: latest_by_url.get(href)
        for (href,) in collect_sorted_tuples(links_df, "href")
    }


def test_catalog_resources_parses_irregular_card_markup(spark, awkward_dir):
    cards_df = jobs.catalog_resources(spark, awkward_dir)
    assert collect_sorted_tuples(
        cards_df.filter("page_id = 1 AND pos = 2"),
        "title",
        "card_text",
        "href",
        "updated",
    ) == [
        (
            "dis-5.zip",
            "dis-5.zip\nFichier revu ici le 05 AOÛT 2025\nA & B < 9\nVoir",
            "https://eau.example/dis-5.zip?a=1&b=2",
            date(2025, 8, 5),
        )
    ]
    assert collect_sorted_tuples(
        cards_df.filter("updated IS NULL"), "page_id", "pos"
    ) == [(4, 0), (4, 1), (5, 0), (6, 1)]
    assert collect_sorted_tuples(
        cards_df.filter("title IS NULL"), "card_text", "href"
    ) == [("", None)]
    assert cards_df.count() == 14


def test_catalog_resources_extracts_all_cards_from_sample_data(spark, sample_dir):
    expected = []
    for row in read_input_rows(sample_dir, "catalog_pages"):
        matches = re.findall(
            r'<div class="([^"]*)">\s*<h4[^>]*>(.*?)</h4>', row["html"] or ""
        )
        titles = [title for classes, title in matches if "border" in classes.split()]
        for pos, title in enumerate(titles):
            expected.append((row["page_id"], pos, re.sub("<.*?>", "", title).strip()))
    cards_df = jobs.catalog_resources(spark, sample_dir)
    assert collect_sorted_tuples(cards_df, "page_id", "pos", "title") == sorted(
        expected
    )


def test_fetch_catalog_replays_latest_page_per_portal(spark, source_dir, target_dir):
    pages = sorted(
        read_input_rows(source_dir, "catalog_pages"), key=lambda row: row["page_id"]
    )
    html_by_url = {row["url"]: row["html"] for row in pages}
    fetched_df = jobs.fetch_catalog(spark, source_dir, target_dir)
    assert collect_sorted_tuples(fetched_df, "page_id", "url", "outcome") == [
        (page_id, url, "failed" if html_by_url[url] is None else "fetched")
        for page_id, url in enumerate(
            sorted(html_by_url), start=pages[-1]["page_id"] + 1
        )
    ]
    assert (
        dict(
            collect_sorted_tuples(
                read_warehouse_table(spark, target_dir, "catalog_pages"), "url", "html"
            )
        )
        == html_by_url
    )


def test_new_portal_is_ingested_end_to_end(spark, tmp_path):
    content_by_path = {
        "/": card("dis-1.zip").encode(),
        "/dis-1.zip": make_sample_archive(WATER_CSV_LINE),
    }

    def fake_send(url, _):
        content = content_by_path.get(url.removeprefix("https://eau.example"))
        return HttpResponse(200, content) if content else HttpResponse(404, b"gone")

    data_dir = append_input_file(tmp_path, "cities", awkward.CITIES)
    append_input_file(tmp_path, "city_aliases", [])
    transport = HttpTransport(requests_per_second=1000, send=fake_send)
    portals = ["https://eau.example/", "https://gone.example/"]
    first_fetch_df = jobs.fetch_catalog(
        spark, data_dir, data_dir, portals=portals, transport=transport
    )
    assert collect_sorted_tuples(first_fetch_df, "page_id", "outcome", "cards") == [
        (1, "fetched", 1),
        (2, "failed", 0),
    ]
    second_fetch_df = jobs.fetch_catalog(spark, data_dir, data_dir, transport=transport)
    assert collect_sorted_tuples(second_fetch_df, "page_id", "url") == [
        (3, portals[0]),
        (4, portals[1]),
    ]
    loaded_df = jobs.water_load(spark, data_dir, data_dir, transport=transport)
    assert collect_sorted_tuples(loaded_df, "CITY_NAME") == [("Avrone",)]


def test_fresh_resources_filters_and_deduplicates_links(spark, awkward_dir):
    assert collect_sorted_tuples(
        jobs.fresh_resources(spark, awkward_dir), "title", "updated", "cards"
    ) == [
        ("dis-1.zip", date(2025, 8, 2), 1),
        ("dis-13.zip", date(2025, 4, 16), 1),
        ("dis-2.zip", date(2025, 4, 15), 2),
        ("dis-5.zip", date(2025, 8, 5), 1),
        ("dis-6.zip", date(2025, 8, 2), 1),
        ("dis-7.zip", date(2025, 8, 2), 1),
    ]


def test_downloads_are_saved_byte_for_byte(spark, source_dir, target_dir):
    expected = []
    for href, row in get_latest_downloads(
        source_dir, jobs.fresh_resources(spark, source_dir)
    ).items():
        if row is None or row["zip_bytes"] is None:
            expected.append((href, "failed", None, None, None))
        else:
            digest = hashlib.sha256(row["zip_bytes"]).hexdigest()
            expected.append(
                (href, "downloaded", row["file_name"], len(row["zip_bytes"]), digest)
            )
    assert (
        collect_sorted_tuples(jobs.fetch_archives(spark, source_dir, target_dir))
        == expected
    )
    saved_digests = [
        hashlib.sha256(f.read_bytes()).hexdigest()
        for f in Path(target_dir, "downloads").iterdir()
    ]
    assert sorted(saved_digests) == sorted(row[4] for row in expected if row[4])


def test_downloads_are_loadable_and_safe_from_path_traversal(spark, tmp_path):
    file_names = ("dis-1.zip", "dis-2.zip", "dis-3.zip")
    source = write_inputs(
        tmp_path,
        cities=awkward.CITIES,
        catalog_pages=[make_page(1, *map(card, file_names))],
    )
    content = make_sample_archive(WATER_CSV_LINE)
    target = tmp_path / "entrepôt à 100%"

    def fake_send(url, _):
        return (
            HttpResponse(404, b"gone")
            if "dis-3" in url
            else HttpResponse(200, content, "../../dis-x.zip")
        )

    transport = HttpTransport(requests_per_second=100, send=fake_send)
    manifest_df = jobs.fetch_archives(spark, source, str(target), transport=transport)
    assert collect_sorted_tuples(manifest_df, "outcome") == [
        ("downloaded",),
        ("downloaded",),
        ("failed",),
    ]
    assert {file.parent for file in tmp_path.rglob("*.zip")} == {target / "downloads"}
    loaded_df = jobs.water_clean(spark, source, archive_dir=str(target / "downloads"))
    assert collect_sorted_tuples(loaded_df, "CITY_NAME") == [("Avrone",), ("Avrone",)]


def test_fetch_archives_resolves_links_against_page_url(spark, tmp_path):
    long_name = "x" * 300
    file_name_by_url = {
        "https://eau.example/%C3%A9t%C3%A9/a%20b.zip": f"{long_name}dis-.zip",
        "https://eau.example/2": f"dis-{long_name}.crdownload",
    }
    cards = [
        card(name).replace("https://eau.example", ".")
        for name in ("été/a b.zip", "2#top")
    ]
    source = write_inputs(
        tmp_path, cities=awkward.CITIES, catalog_pages=[make_page(1, *cards)]
    )
    content = make_sample_archive(WATER_CSV_LINE)
    target = str(tmp_path / "target")
    transport = HttpTransport(
        100, send=lambda url, _: HttpResponse(200, content, file_name_by_url[url])
    )
    manifest_df = jobs.fetch_archives(spark, source, target, transport=transport)
    assert collect_sorted_tuples(manifest_df, "href", "file_name") == [
        ("./2#top", f"dis-{long_name}.crdownload"),
        ("./été/a b.zip", f"{long_name}dis-.zip"),
    ]
    audit_df = jobs.archive_audit(spark, source, archive_dir=f"{target}/downloads")
    assert collect_sorted_tuples(
        audit_df.selectExpr("file_name LIKE '%crdownload'", "outcome")
    ) == [
        (False, "read"),
        (True, "skipped"),
    ]


@pytest.mark.parametrize(
    "href",
    [
        "g",
        "./g/",
        "/g",
        "//g",
        "?y",
        "g?y/./x",
        ".",
        "..",
        "../../../g",
        "/./g",
        "g/../h",
    ],
)
def test_resolve_link_matches_urljoin_for_standard_links(href):
    for page_url in ("http://a/b/c/d;p?q", "http://a"):
        assert resolve_link(href, page_url) == urljoin(page_url, href)


def test_qualify_path_returns_encoded_uri_with_scheme(spark):
    assert paths.qualify_path(spark, "/data/é 1") == "file:///data/%C3%A9%201"


def test_archive_parsing_tolerates_short_rows_and_blank_lines(spark, tmp_path):
    csv_texts = [
        ' \t\ncdreseau,dateprel\n1\n \r\n" "\n"a\n \nb","c"d\n\t',
        " \n",
        "cdreseau\n1,2",
        'cdreseau\n"1\n',
    ]
    archives = [
        make_archive_row(archive_id, make_zip({"PLV": text}))
        for archive_id, text in enumerate(csv_texts)
    ]
    source = write_inputs(tmp_path, water_archives=archives)
    rows = collect_sorted_tuples(
        jobs.archive_rows(spark, source), "row_no", "cdreseau", "dateprel"
    )
    assert rows == [(1, "1", None), (2, " ", None), (3, "a\n \nb", "cd")]
    audit_rows = collect_sorted_tuples(
        jobs.archive_audit(spark, source), "outcome", "sample_rows"
    )
    assert audit_rows == [("read", 3), *[("unreadable", None)] * 3]


def test_archive_rows_and_audit_match_reference(spark, source_dir, target_dir):
    archives = read_input_rows(source_dir, "water_archives")
    assert_same_rows(
        jobs.archive_rows(spark, source_dir, target_dir),
        brute_force.archive_rows(archives),
    )

    expected_audits = []
    for row in archives:
        members = brute_force.read_csv_members(row["zip_bytes"])
        stats = (None, None, None)
        outcome = (
            "unreadable" if members is None else "read" if members else "no_member"
        )
        if not brute_force.is_wanted(row):
            outcome = "skipped"
        if outcome == "read":
            tables = members.values()
            missing_columns = [
                column
                for column in water.SOURCE_COLUMNS
                if any(column not in table[0] for table in tables)
            ]
            stats = (
                len(tables),
                sum(len(table) - 1 for table in tables),
                sorted(missing_columns),
            )
        expected_audits.append((row["archive_id"], row["file_name"], outcome, *stats))
    assert collect_sorted_tuples(jobs.archive_audit(spark, source_dir)) == sorted(
        expected_audits
    )
    unreadable_ids = collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "unreadable_archives"), "archive_id"
    )
    assert unreadable_ids == sorted(
        audit[:1] for audit in expected_audits if audit[2] == "unreadable"
    )


def test_archives_over_buffer_limit_yield_same_rows(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(archive_reader, "_HELD_BYTES", 0)
    monkeypatch.setattr(archive_reader, "_ROWS_PER_BLOCK", 2)
    monkeypatch.setattr(archive_reader, "_BLOCKS_PER_BATCH", 2)
    expected = brute_force.archive_rows(read_input_rows(awkward_dir, "water_archives"))
    assert_same_rows(jobs.archive_rows(spark, awkward_dir), expected)


def test_water_clean_filters_to_monitored_cities(spark, source_dir):
    assert_same_rows(
        jobs.water_clean(spark, source_dir), brute_force.build_water_rows(source_dir)
    )


def test_streaming_archives_matches_batch_output(spark, source_dir):
    expected = brute_force.build_water_rows(source_dir, None, "archive_id")
    assert_same_rows(jobs.stream_water_archives(spark, source_dir), expected)


def test_water_load_appends_fresh_archives_idempotently(spark, source_dir, target_dir):
    downloads = get_latest_downloads(
        source_dir, jobs.fresh_resources(spark, source_dir)
    )
    expected = brute_force.build_water_rows(
        source_dir, list(filter(None, downloads.values()))
    )
    for _ in range(2):
        assert_same_rows(jobs.water_load(spark, source_dir, target_dir), expected)


def test_incremental_load_resumes_from_load_log_watermark(
    spark, source_dir, target_dir
):
    load_log = read_input_rows(source_dir, "load_log")
    watermark = max(
        row["loaded_at"] for row in load_log if row["table_name"] == "water_clean"
    )
    downloads = get_latest_downloads(
        source_dir, jobs.fresh_resources(spark, source_dir, since=watermark)
    )
    expected = brute_force.build_water_rows(
        source_dir, list(filter(None, downloads.values()))
    )
    assert expected
    assert_same_rows(
        jobs.water_incremental_load(spark, source_dir, target_dir), expected
    )
    assert jobs.water_incremental_load(spark, source_dir, target_dir).isEmpty()
    log_entries = collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "load_log"), "load_id", "row_count"
    )
    assert [count for _, count in log_entries[len(load_log) :]] == [len(expected), 0]


def test_incremental_load_recovers_from_failed_sample_write(
    spark, tmp_path, target_dir, monkeypatch
):
    source = write_inputs(
        tmp_path,
        cities=awkward.CITIES,
        catalog_pages=[make_page(1, card("dis-1.zip"))],
        water_archives=[
            make_archive_row(1, make_sample_archive(WATER_CSV_LINE, WATER_CSV_LINE))
        ],
    )
    original_write_part = MultipartTable.write_part

    def fail_on_sample_write(table, df, part):
        if table.path.endswith("water_clean.parquet"):
            raise RuntimeError("stopped")
        original_write_part(table, df, part)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MultipartTable, "write_part", fail_on_sample_write)
        jobs.water_incremental_load(spark, source, target_dir)
    assert read_warehouse_table(spark, target_dir, "load_log").isEmpty()
    assert jobs.water_incremental_load(spark, source, target_dir).count() == 2


def test_release_merge_keeps_latest_row_per_key_regardless_of_cutoffs(
    spark, source_dir, target_dir
):
    rows = brute_force.archive_rows(read_input_rows(source_dir, "water_archives"))
    versions_by_key = {}
    for row in sorted(
        rows, key=lambda row: (row["archive_id"], row["member"], row["row_no"])
    ):
        versions_by_key.setdefault((row["referenceprel"], row["cdreseau"]), []).append(
            row
        )
    expected = [
        {column: versions[-1][column] for column in (*RELEASE_COLUMNS, "archive_id")}
        | {"releases": len({row["archive_id"] for row in versions})}
        for key, versions in versions_by_key.items()
        if None not in key
    ]
    assert_same_rows(jobs.water_release_merge(spark, source_dir, target_dir), expected)
    assert_same_rows(
        jobs.water_release_merge(spark, source_dir, target_dir, cutoffs=()), expected
    )
    null_key_count = sum(
        len(versions) for key, versions in versions_by_key.items() if None in key
    )
    assert (
        read_warehouse_table(spark, target_dir, "water_quarantine").count()
        == null_key_count
    )


def test_corrected_archive_rewrites_only_affected_partition(
    spark, tmp_path, target_dir
):
    lines = [WATER_CSV_LINE.replace(",001,", f",{area:03}0007,") for area in range(6)]
    initial_archives = [
        make_archive_row(area, make_sample_archive(line))
        for area, line in enumerate(lines)
    ]
    for archives in (
        initial_archives,
        [make_archive_row(9, make_sample_archive(lines[2].replace("ok", "corrected")))],
    ):
        files_before = list_data_files(target_dir, "water_current")
        source = append_input_file(tmp_path, "water_archives", archives)
        current_df = jobs.water_release_merge(spark, source, target_dir, cutoffs=())
    assert collect_sorted_tuples(current_df, "conclusionprel", "releases") == [
        ("corrected", 2),
        *[("ok", 1)] * 5,
    ]
    rewritten_files = files_before - list_data_files(target_dir, "water_current")
    assert [file.parent.name for file in rewritten_files] == ["area=2"]


def test_release_changes_diffs_consecutive_archives_per_url(spark, source_dir):
    expected, previous_by_url = [], {}
    for row in sorted(
        read_input_rows(source_dir, "water_archives"), key=lambda row: row["archive_id"]
    ):
        if not (
            brute_force.is_wanted(row)
            and brute_force.read_csv_members(row["zip_bytes"])
        ):
            continue
        records = sorted(
            brute_force.archive_rows([row]), key=lambda r: (r["member"], r["row_no"])
        )
        new_rows = {
            (r["referenceprel"], r["cdreseau"]): [
                r[column] for column in RELEASE_COLUMNS
            ]
            for r in records
        }
        new_rows = {key: values for key, values in new_rows.items() if None not in key}
        if row["url"] in previous_by_url:
            old_id, old_rows = previous_by_url[row["url"]]
            common_keys = old_rows.keys() & new_rows.keys()
            unchanged_count = sum(old_rows[key] == new_rows[key] for key in common_keys)
            counts = (
                len(new_rows) - len(common_keys),
                len(old_rows) - len(common_keys),
                len(common_keys) - unchanged_count,
                unchanged_count,
            )
            expected.append((row["archive_id"], row["url"], old_id, *counts))
        previous_by_url[row["url"]] = row["archive_id"], new_rows
    assert any(counts[5] for counts in expected)
    assert (
        collect_sorted_tuples(jobs.water_release_changes(spark, source_dir)) == expected
    )
