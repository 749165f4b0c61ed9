"""Declared schemas and spreadsheet exports read by position."""

import json
import tempfile


def test_raw_pages_landing_zone(spark, tmp_path):
    from adpulse.operators.ads import flatten_pages
    from adpulse.sources.adlib import read_raw_pages
    # A made-up result page in the crawler's landing layout.
    doc = {"data": {"ad_library_main": {"search_results_connection": {
        "edges": [{"node": {"collated_results": [{
            "page_id": "123", "ad_archive_id": "9", "start_date": "1735689600",
            "end_date": None, "publisher_platform": ["FACEBOOK"],
            "snapshot": {"body": {"text": "Hi https://x.example/a"}, "link_url": None,
                         "images": [], "videos": [], "cards": []}}]}}],
        "page_info": {"has_next_page": False, "end_cursor": None}}}}}
    folder = tmp_path / "raw" / "123"
    folder.mkdir(parents=True)
    (folder / "123.00002.json").write_text(json.dumps(doc, indent=2))
    pages = read_raw_pages(spark, str(tmp_path / "raw"))
    row = pages.first()
    assert (row.page_id, row.file_no) == ("123", 2) and row.fetched_at is not None
    ad = flatten_pages(pages).first()
    assert (ad.ad_id, ad.product_link, ad.start_date, ad.platforms) == \
        ("9", "https://x.example/a", "2025-01-01", "FACEBOOK")
