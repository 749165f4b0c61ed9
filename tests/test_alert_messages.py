"""Alerts as people read them: display rows, table cards, Markdown and queued messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adpulse.functions.numbers import VND_PER_USD
from adpulse.plans import cpc
from tests.test_streams_outbox import SCHEMA, TS

GG_SCHEMA = ("export_id bigint, exported_at timestamp, account_id bigint, date date, campaign_name string, "
             "impressions bigint, clicks bigint, cost double, conversions double, channel string, region string, "
             "url string, dmc3 string")
USD = int(VND_PER_USD)


def social(day, category, usd, views):
    return (1, TS, 7, dt.date(2025, 3, day), "c", "a", usd * USD, 9, views, 0, "HN", "u", category)


def search(day, category, channel, usd, clicks):
    return (1, TS, 7, dt.date(2025, 3, day), "c", 9, clicks, usd * float(USD), 0.0, channel, "HN", "u", category)


@pytest.fixture
def base(spark, tmp_path):
    """Two days of both platforms.

    Social: TVs rise from 10 to 20 dollars and phones fall from 40 to 30, so that
    the total stays at 55 and only its price per view moves. Search: one category
    costs a quarter less, the other the same.
    """
    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    land("fb_ad_daily", [social(1, "Tivi", 10, 10), social(1, "Phone", 40, 10), social(2, "Tivi", 20, 10),
                         social(2, "Phone", 30, 30), social(1, "Same", 5, 5), social(2, "Same", 5, 5)], SCHEMA)
    land("gg_ad_daily", [search(1, "Tivi", "Search", 8, 4), search(2, "Tivi", "Search", 6, 4),
                         search(1, "Phone", "Video", 3, 3), search(2, "Phone", "Video", 3, 3)], GG_SCHEMA)
    return str(tmp_path)


def money(usd):
    return str(usd * USD)


# Category, cost and previous cost, price per view and its previous value.
SOCIAL = {
    "TOTAL": (f"🔴 {money(55)} (0.0%)", 55.0 * USD, "🟢 1.22 (-44.44%)", 2.2),
    "Phone": (f"🟢 {money(30)} (-25.0%)", 40.0 * USD, "🟢 1.0 (-75.0%)", 4.0),
    "Tivi": (f"🔴 {money(20)} (100.0%)", 10.0 * USD, "🔴 2.0 (100.0%)", 1.0),
}
SEARCH = (f"🟢 {money(6)}.0 (-25.0%)", 8.0 * USD, "🟢 1.5 (-25.0%)", 2.0)


def test_display_rows(spark, base):
    rows = cpc.cpc_fb_alert_display(spark, base).orderBy("sort_no").collect()
    assert {r.dmc3: (r.cost_d, r.prev_cost_d1, r.cpc_d, r.prev_cpc_d1) for r in rows} == SOCIAL
    assert [r.sort_no for r in rows] == [1, 2, 3] and rows[0].dmc3 == "TOTAL" and {r.channel for r in rows} == {None}
    rows = cpc.cpc_gg_alert_display(spark, base).orderBy("sort_no").collect()
    assert [tuple(r) for r in rows] == [("TOTAL", "Search", *SEARCH, 1), ("Tivi", "Search", *SEARCH, 2)]


def test_missing_figures(spark):
    """A total without costs or views shows no text, and the card says so."""
    alerts = spark.createDataFrame([("TOTAL", None, None, 100.0, 0.126, None, 100.0), ("Tivi", 7, 5, 40.0, None, 2.0, 100.0)],
                                   "dmc3 string, cost bigint, prev_cost bigint, cost_pct double, cpc double, prev_cpc double, cpc_pct double")
    display = cpc.display_rows(alerts, cpc.FB)
    assert [tuple(r) for r in display.orderBy("sort_no").collect()] == [
        ("TOTAL", None, None, None, "🔴 0.13 (100.0%)", None, 1), ("Tivi", None, "🔴 7 (40.0%)", 5.0, None, 2.0, 2)]
    assert cpc.alert_markdown(display, cpc.FB).first().markdown.split("\n")[2:] == [
        "| TOTAL | None | None | 🔴 0.13 (100.0%) | None |", "| Tivi | 🔴 7 (40.0%) | 5.0 | None | 2.0 |"]


def test_card(spark, base):
    cards = {r.platform: r for r in cpc.cpc_alert_card(spark, base).collect()}
    assert {(r.platform, r.title, r.rows) for r in cards.values()} == {
        ("fb", "CPC Alert [FB] - 2025-03-02", 3), ("gg", "CPC Alert [GG] - 2025-03-02", 2)}
    names = ["dmc3", "channel", "cost (D)", "prev_cost (D-1)", "cpc (D)", "prev_cpc (D-1)"]
    line = lambda category: dict(zip(names, [category, "Search", SEARCH[0], f"{money(8)}.0", SEARCH[2], "2.0"]))
    assert json.loads(cards["gg"].card) == {
        "schema": "2.0",
        "header": {"title": {"tag": "plain_text", "content": "CPC Alert [GG] - 2025-03-02"}},
        "body": {"elements": [{
            "tag": "table", "page_size": 10, "row_height": "low",
            "header_style": {"text_align": "left", "bold": True, "background_style": "grey"},
            "columns": [{"name": n, "display_name": n, "data_type": "text", "width": "auto", "horizontal_align": "left"}
                        for n in names],
            "rows": [line("TOTAL"), line("Tivi")]}]}}
    table = json.loads(cards["fb"].card)["body"]["elements"][0]
    assert [c["name"] for c in table["columns"]] == [n for n in names if n != "channel"]
    assert [r["dmc3"] for r in table["rows"]] == ["TOTAL", "Phone", "Tivi"]


def test_markdown(spark, base):
    got = {r.platform: r.markdown for r in cpc.cpc_alert_markdown(spark, base).collect()}
    line = f"| Search | {SEARCH[0]} | {money(8)}.0 | {SEARCH[2]} | 2.0 |"
    assert got["gg"] == ("| dmc3 | channel | cost (D) | prev_cost (D-1) | cpc (D) | prev_cpc (D-1) |\n"
                         f"| --- | --- | --- | --- | --- | --- |\n| TOTAL {line}\n| Tivi {line}")
    assert got["fb"].startswith("| dmc3 | cost (D) | prev_cost (D-1) | cpc (D) | prev_cpc (D-1) |\n| --- | --- | --- | --- | --- |\n| TOTAL |")


def test_no_alerts_no_card(spark, base):
    """A day on which nothing moves gives no card, table or message."""
    calm = cpc.display_rows(cpc.cpc_gg_alerts(spark, base).where("false"), cpc.GG)
    assert cpc.alert_markdown(calm, cpc.GG).isEmpty()
    assert cpc.alert_card(calm, F.lit(dt.date(2025, 3, 2)), cpc.GG).isEmpty()
