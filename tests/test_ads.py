"""Ad flattening rules and the ad reports on hand-built result pages."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from adpulse.operators.ads import edges, flatten, latest_per_ad, reject_reasons
from adpulse.operators.components import connected_components
from adpulse.plans.ads import ingest_ads

NBSP = "\u00a0"


@pytest.fixture(scope="module")
def page_schema(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/ad_pages.parquet").schema


def snap(body=None, text=None, link=None, images=None, videos=None, cards=None):
    return {"body": body if body is not None else ({"text": text} if text is not None else None),
            "link_url": link,
            "images": [{"resized_image_url": i} for i in images] if images is not None else None,
            "videos": [{"video_preview_image_url": v} for v in videos] if videos is not None else None,
            "cards": cards}


def result(ad_id, snapshot, start="1735689600", end=None, platforms=("FACEBOOK",), page="P"):
    return {"page_id": page, "ad_archive_id": ad_id, "snapshot": snapshot,
            "start_date": start, "end_date": end,
            "publisher_platform": list(platforms) if platforms is not None else None}


def page(page_id, file_no, results, fetched=dt.datetime(2026, 1, 1, 1, 0)):
    edges_ = [{"node": {"collated_results": r}} for r in results]
    return {"page_id": page_id, "file_no": file_no, "fetched_at": fetched,
            "response": {"data": {"ad_library_main": {"search_results_connection": {
                "edges": edges_, "page_info": {"has_next_page": True, "end_cursor": "cur"}}}}}}


def card(body=None, link=None, image=None, video=None):
    return {"body": body, "link_url": link, "resized_image_url": image,
            "video_preview_image_url": video}


# Ad texts and links below are made up for the test.
CASES = [
    # (snapshot, expected ad_body, product_link, image_url)
    (snap(text="Hello", link="https://a.example/x", images=["i1"]),
     "Hello", "https://a.example/x", "i1"),
    (snap(body=None, link=None), "N/A", "N/A", None),
    (snap(text="{{ product.brand }}", link="L"), "", "L", None),
    (snap(text="{{product.brand}}", cards=[card(body="card body", link="CL", image="CI")]),
     "card body", "CL", "CI"),
    (snap(text="Keep", link="", cards=[card(body="x", link="CL", image="", video="CV")]),
     "Keep", "CL", "CV"),
    (snap(text="see https://shop.example/p/1" + NBSP + "now", link=None),
     "see https://shop.example/p/1" + NBSP + "now", "https://shop.example/p/1", None),
    (snap(text="no link here", link=""), "no link here", "", None),
    (snap(text="v", images=[""], videos=["vid"]), "v", "N/A", "vid"),
    (snap(text="v", images=["img"], videos=["vid"], cards=[card()]), "v", "N/A", None),
    (snap(text="Body http://x.example/a and https://y.example/b", link=None),
     "Body http://x.example/a and https://y.example/b", "http://x.example/a", None),
]


def test_flatten_rules(spark, page_schema):
    results = [[result(f"A{i}", s)] for i, (s, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame([page("P", 1, results)], page_schema)
    got = {r.ad_id: r for r in flatten(edges(df)).collect()}
    for i, (_, body, link, image) in enumerate(CASES):
        r = got[f"A{i}"]
        assert (r.ad_body, r.product_link, r.image_url) == (body, link, image), i


def test_dates_platforms_and_rejects(spark, page_schema):
    results = [[result("A", snap(text="t"), start="1735689600", end="1735776000",
                       platforms=["FACEBOOK", "INSTAGRAM"])],
               [result("B", snap(text="t"), start="", end=None, platforms=[])],
               [result("C", None, start="17x")],
               [], None]
    df = spark.createDataFrame([page("P", 4, results)], page_schema)
    got = {r.ad_id: r for r in flatten(edges(df)).collect()}
    assert (got["A"].start_date, got["A"].end_date, got["A"].platforms) == \
        ("2025-01-01", "2025-01-02", "FACEBOOK,INSTAGRAM")
    assert (got["B"].start_date, got["B"].platforms) == (None, "")
    assert got["C"].ad_body == "N/A"
    rejects = sorted((r.edge_no, r.reason) for r in reject_reasons(edges(df)).collect())
    assert rejects == [(2, "bad_start_date"), (3, "no_snapshot"), (4, "no_result"),
                       (5, "no_result")]


def test_each_ingest_replaces_the_ads_table(spark, page_schema, tmp_path):
    """The table holds the ads of the last ingest only, also when that had none."""
    path = f"{tmp_path}/ads"
    found = lambda *ads: ingest_ads(spark.createDataFrame(
        [page("P", 1, [[result(a, snap(text="t"))] for a in ads] + [[]])], page_schema), path).orderBy("ad_id").collect()
    assert [r.ad_id for r in found("A", "B", "B")] == ["A", "B", "B"]
    assert [r.ad_id for r in found("C")] == ["C"]
    assert found() == [] and spark.read.parquet(path).columns == [
        "page_id", "ad_id", "ad_body", "product_link", "start_date", "end_date", "platforms", "image_url"]


def test_latest_per_ad_prefers_latest_fetch_then_file_then_first_edge(spark, page_schema):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 8)
    pages = [page("P", 1, [[result("A", snap(text="old"))]], t0),
             page("P", 2, [[result("A", snap(text="first"))], [result("A", snap(text="second"))]], t1),
             page("P", 1, [[result("A", snap(text="lower file"))]], t1)]
    df = spark.createDataFrame(pages, page_schema)
    row = latest_per_ad(flatten(edges(df))).first()
    assert (row.ad_body, row.seen) == ("first", 4)


def brute_components(items):
    """Union-find over all pairs sharing a value (small inputs only)."""
    parent = {i: i for i, _ in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, va), (b, vb) in itertools.combinations(items, 2):
        if va & vb:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in parent if find(j) == find(i)) for i in parent}


def test_connected_components_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    items = [(f"ad{n:03d}", {f"v{rnd.randrange(40)}" for _ in range(rnd.randrange(0, 3))})
             for n in range(120)]
    rows = [(i, v) for i, vs in items for v in (vs or {None})]
    links = spark.createDataFrame(rows, "item string, value string")
    got = {r.item: r.label for r in connected_components(links).collect()}
    assert got == brute_components(items)


def test_top_k_matches_full_sort(spark):
    from adpulse.operators.topk import top_k
    import random
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rnd.randrange(1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = {(r.g, r.rank): r.id for r in
           top_k(df, ["g"], [F.col("v").desc(), "id"], 5, ["id"], buckets=16).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected.update({(g, k + 1): r[1] for k, r in enumerate(best)})
    assert got == expected


def test_creative_reuse_daily_on_built_pages(spark, page_schema, tmp_path):
    from adpulse.plans.ads import ads_creative_reuse_daily

    def day(n):
        return str(1735689600 + 86400 * (n - 1))  # 2025-01-0n, UTC
    shared = snap(text="t", images=["img-shared"])
    results = [
        [result("A1", shared, start=day(1), end=None, page="P1")],
        [result("A2", shared, start=day(2), end=None, page="P2")],
        [result("A3", shared, start=day(2), end=day(2), page="P2")],
        # no image: sets the latest date seen (the 5th) but names no creative
        [result("A4", snap(text="t"), start=day(1), end=day(5), page="P3")],
        [result("A5", snap(text="t", images=["img-solo"]), start=day(1), end=day(2), page="P3")],
        [result("A6", shared, start="", end=None, page="P4")],
        [result("A7", shared, start=day(3), end=day(2), page="P5")],
    ]
    spark.createDataFrame([page("X", 1, results)], page_schema) \
        .write.parquet(str(tmp_path / "ad_pages.parquet"))
    got = {(str(r.day), r.image_url): (r.pages, r.ads)
           for r in ads_creative_reuse_daily(spark, str(tmp_path)).collect()}
    assert got == {("2025-01-02", "img-shared"): (2, 3),
                   ("2025-01-03", "img-shared"): (2, 2),
                   ("2025-01-04", "img-shared"): (2, 2),
                   ("2025-01-05", "img-shared"): (2, 2)}
