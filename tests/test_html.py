"""Listing extraction: the lenient tree rules, and a render-then-parse round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import pyarrow as pa

from hoopcast.operators import listing as L
from hoopcast.sources import html as H
from hoopcast.sources.html import extract_rows, parse_listing


def wrap(body: str) -> str:
    return f'<html><body><div class="content">{body}</div></body></html>'


def test_rows_are_clear_children_of_content():
    html = ('<div class="content"><div class="clear">'
            '<div>a</div></div><p><span class="clear"><div>x</div></span></p>'
            '<div class="clearfix"><div>y</div></div><span class="row clear" data-esd="1"></span>'
            '</div>')
    rows = parse_listing(html)
    assert rows == [(None, ["a"]), ("1", [])]


def test_nested_cells_repeat_text_and_entities_decode():
    rows = parse_listing(wrap('<div class="clear"><div>a<div>b</div><br>&amp;</div></div>'))
    assert rows == [(None, ["ab&", "b"])]


def test_whitespace_kept_comments_and_scripts_hold_no_text():
    rows = parse_listing(wrap('<div class="clear"><div>\n  A&nbsp;B <!-- c --></div>'
                              '<div><script>var x = "<div>";</script>z</div>'
                              '<div><template><b>t</b></template>y<ruby>r<rt>x</rt></ruby></div>'
                              '</div>'))
    assert rows == [(None, ["\n  A\u00a0B ", "z", "yr"])]


def test_unclosed_and_stray_end_tags():
    # The first row is never closed, so the second "row" is its child, not a
    # child of the listing: it and its inner div are both cells of the first.
    html = ('<div class="content"><div class="clear"><div>a</span>b</div>'
            '<div class="clear"><div>c</div></div></div>')
    assert parse_listing(html) == [(None, ["ab", "c", "c"])]


def test_cut_off_tag_at_end_is_ignored():
    html = '<div class="content"><div class="clear"><div>a</div><di'
    assert parse_listing(html) == [(None, ["a"])]


def test_attribute_without_value_and_null_page():
    assert parse_listing(wrap('<div class="clear" data-esd><div>a</div></div>')) == [("", ["a"])]
    assert parse_listing(None) == []
    assert parse_listing("<html>503</html>") == []


def _render(game: dict, results: bool) -> str:
    cells = [""] * 29
    cells[2] = "FT" if results else "7:30 PM ET"
    cells[3] = f"\n   {game['home']} \t"
    cells[17] = f" {game['away']} "
    if results:
        cells[5], cells[19] = str(game["hscore"]), str(game["ascore"])
        for i, q in enumerate(game["hq"]):
            cells[9 + i] = str(q)
        for i, q in enumerate(game["aq"]):
            cells[23 + i] = str(q)
    esd = game["game_date"].strftime("%Y%m%d%H%M%S")
    inner = "".join(f"<div>{c.replace('&', '&amp;')}</div>" for c in cells)
    return f'<div class="row clear" data-esd="{esd}">{inner}</div>'


def test_round_trip_results_and_schedule(spark):
    # games, teams and scores made up for the test
    games = [
        {"game_date": dt.datetime(2024, 1, 15, 0, 30), "home": "Harbor Owls",
         "away": "Mesa Foxes", "hscore": 112, "hq": [30, 25, 28, 29],
         "ascore": 104, "aq": [22, 31, 24, 27]},
        {"game_date": dt.datetime(2024, 1, 15, 2, 0), "home": "Pines & Lakes",
         "away": "Río Grande", "hscore": 120, "hq": [25, 25, 25, 35],
         "ascore": 110, "aq": [30, 20, 30, 30]},
    ]
    header = '<div class="clear"><div>Results</div></div>'
    results_page = wrap(header + "".join(_render(g, True) for g in games))
    schedule_page = wrap('<div class="clear sep"><span>Monday</span></div>'
                         + "".join(_render(g, False) for g in games))
    pages = spark.createDataFrame(
        [(1, "r", dt.datetime(2024, 1, 16, 5, 0), "results", results_page),
         (2, "s", dt.datetime(2024, 1, 16, 5, 0), "schedule", schedule_page)],
        "page_id long, url string, fetched_at timestamp, kind string, html string")
    classified = L.classified_rows(pages)
    got = L.valid_results(classified).orderBy("row_no").collect()
    assert [(r.game_date, r.home, r.away, r.hscore, r.hq1, r.hq4, r.ascore, r.aq4)
            for r in got] == [(g["game_date"], g["home"], g["away"], g["hscore"], g["hq"][0],
                               g["hq"][3], g["ascore"], g["aq"][3]) for g in games]
    assert {r.scrape_date for r in got} == {20240116}
    sched = L.valid_schedule(classified).orderBy("row_no").collect()
    assert [(r.row_no, r.game_date, r.home, r.away) for r in sched] == \
        [(i + 1, g["game_date"], g["home"], g["away"]) for i, g in enumerate(games)]


def test_extract_rows_keeps_requested_columns(spark):
    pages = spark.createDataFrame(
        [(7, wrap('<div class="clear"><div>x</div></div>')), (8, None)],
        "page_id long, html string")
    rows = extract_rows(pages).collect()
    assert [(r.page_id, r.row_no, r.esd, r.cells) for r in rows] == [(7, 0, None, ["x"])]
    assert extract_rows(pages.where(F.col("page_id") == 8)).count() == 0


def test_rows_of_many_pages_are_handed_on_in_small_batches(monkeypatch):
    """Four pages of three rows and an empty page arrive as one batch; no batch of rows holds more than its bound."""
    monkeypatch.setattr(H, "TEXT_PER_BATCH", 20)
    rows = "".join(f'<div class="clear" data-esd="{n}"><div>nine text</div></div>' for n in range(3))
    pages = pa.RecordBatch.from_pydict({"page_id": [1, 2, 3, 4, 5], "html": [wrap(rows), wrap(rows), None, wrap(rows), wrap(rows)]})
    found = list(H._row_batches(iter([pages]), ["page_id"]))
    assert [b.num_rows for b in found] == [2] * 6
    assert [tuple(r.values()) for b in found for r in b.to_pylist()] == \
        [(page, n, str(n), ["nine text"]) for page in (1, 2, 4, 5) for n in range(3)]


def test_plain_and_stdlib_paths_agree_on_landed_pages():
    import os

    import pyarrow.parquet as pq

    from hoopcast.sources.html import parse_listing_stdlib
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "landed_pages.parquet")
        for html in pq.read_table(path, columns=["html"]).column("html").to_pylist():
            assert parse_listing(html) == parse_listing_stdlib(html)


def test_neighbouring_text_elements_keep_the_tree_rules():
    """Elements that hold only text are read together; each page is plain markup, so both readers must agree on it."""
    cells = "".join(f"<div>{n}</div>" for n in range(250))
    pages = {
        f'<div class="clear">{cells}</div>': [(None, [str(n) for n in range(250)])],
        '<div class="clear" data-esd="1">x > y<div>a > b</div> <span>no</span><DIV>&amp;</DIV><div></div></div>':
            [("1", ["a > b", "&", ""])],
        '<div class="clear" data-esd="2">text</div><p class="clear"></p><div>no row</div>': [("2", []), (None, [])],
        '<div class="clear"><div> <b>a</b>&lt;<div>b</div> </div><div>c</div></div>': [(None, [" a<b ", "b", "c"])],
        '<div class="clear"><template><div>t</div></template><div>u</div></div>': [(None, ["", "u"])],
        '<div class="clear content"><div>a</div><div class="clear"><div>b</div></div></div>':
            [(None, ["a", "b", "b"]), (None, ["b"])],
    }
    for body, rows in pages.items():
        html = f'<p>head</p><a href="/">menu</a>{wrap(body)}<script>end</script>'
        H._rows_plain(html)  # raises if the page is not plain
        assert parse_listing(html) == H.parse_listing_stdlib(html) == rows


def test_text_elements_are_taken_together():
    html = "<div>1</div> <div class=\"score\">2</div><span>3</span></div>"
    assert H._TEXT_ELEMENTS.match(html).group() == html.removesuffix("</div>")


def test_markup_outside_the_plain_grammar_is_still_read():
    # a comment, single quotes and a bare '<' send the page to the stdlib path
    html = ("<div class='content'><!-- x --><div class='clear' data-esd=1>"
            "<div>a < b</div></div></div>")
    assert parse_listing(html) == [("1", ["a < b"])]
