"""Stat tables from HTML pages: positions, decoding, row classes, comments and second tables."""

from __future__ import annotations

from cohortcast.plans import scoring
from cohortcast.sources import html_tables as H

# A made-up page for the test, with the awkward parts real pages have.
PAGE = """<html><body><p>Totals &amp; rates<br>notes</p>
<!-- <table id="totals"><tr class="full_table"><td>0</td></tr></table> -->
<table id="totals"><thead><tr><th>Rk</th><th>Player</th><th>Age</th></tr></thead>
<tbody>
<tr class="full_table"><td>1</td><td><a href="/players/d/doe01.html">Jo&#111; O&apos;Neil</a></td><td></td></tr>
<tr class="thead"><th>Rk</th><th>Player</th><th>Age</th></tr>
<tr class="partial_table"><td>2</td><td><a href="/players/x/x01.html">X</a></td><td>30</td></tr>
<tr class="full_table italic"><td>3</td><td><a href="/players/j/j.doe02.html">Ann<br>Lee</a></td><td> 22 </td></tr>
</tbody></table>
<table id="totals_summary"><tbody><tr class="full_table"><td>9</td><td>S</td><td>40</td></tr></tbody></table>
</body></html>"""


def test_rows_positions_and_text(spark):
    pages = spark.createDataFrame([(7, PAGE)], "page_id bigint, html string")
    rows = H.table_rows(pages, "totals").orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == [1, 2]
    assert rows[0].header == ["Rk", "Player", "Age"]
    assert rows[0].cells == ["1", "Joo O'Neil", ""]
    assert rows[1].cells == ["3", "AnnLee", " 22 "]
    assert rows[0].cell_links[1] == "/players/d/doe01.html"


def test_link_ids(spark):
    pages = spark.createDataFrame([(7, PAGE)], "page_id bigint, html string")
    rows = H.table_rows(pages, "totals").select("row_pos", H.link_id(1).alias("pid")).orderBy("row_pos").collect()
    assert [r.pid for r in rows] == ["doe01", "j"]


def test_page_links_skip_comments(spark):
    pages = spark.createDataFrame([(7, PAGE)], "page_id bigint, html string")
    hrefs = sorted(r.href for r in H.page_links(pages).collect())
    assert hrefs == ["/players/d/doe01.html", "/players/j/j.doe02.html", "/players/x/x01.html"]


def test_latest_fetch_per_url(spark):
    import datetime as dt

    pages = spark.createDataFrame(
        [(1, "u", dt.datetime(2016, 1, 1), "a"), (2, "u", dt.datetime(2016, 2, 1), "b"), (3, "v", dt.datetime(2016, 1, 1), "c")],
        "page_id bigint, url string, fetched_at timestamp, html string")
    assert sorted(r.page_id for r in H.latest_fetches(pages, pages).collect()) == [2, 3]


def test_latest_fetches_keep_each_row_once(spark):
    pages = spark.createDataFrame([(1, "u", 1), (1, "v", 1), (2, "w", None), (None, "x", 1)], "page_id long, url string, fetched_at int")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "page_id long, text string")
    assert sorted(tuple(r) for r in H.latest_fetches(pages, rows).collect()) == [(1, "a"), (1, "a"), (2, "b")]


def joined_columns(df) -> set[str]:
    """The names of all columns that the joins of ``df`` take in, as Spark plans them."""
    found, todo = set(), [df._jdf.queryExecution().optimizedPlan()]
    while todo:
        node = todo.pop()
        below = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            found |= {x.output().apply(i).name() for x in below for i in range(x.output().size())}
        todo += below
    return found


def test_only_wanted_cells_are_joined(spark):
    pages = spark.createDataFrame([(7, "u", 1990, 1, PAGE)], "page_id long, url string, season int, fetched_at int, html string")
    columns = joined_columns(scoring.nba_page_rows(pages).select("player_id", "pts"))
    assert columns == {"page_id", "player_id", "pts"}


def test_repeated_header_names_keep_the_first_column(spark):
    # A made-up table whose header repeats a column name and has fewer names than cells.
    rows = spark.createDataFrame([(["Rk", "Pos", "Pos"], ["1", "C", "F", "extra"])], "header array<string>, cells array<string>")
    got = rows.select(H.header_map().alias("m")).collect()[0].m
    assert got == {"Rk": "1", "Pos": "C"}


def test_repeated_tags_are_read_once():
    # Made up for the test: a quoted '>' in a tag, and a script that looks like a cell.
    row = "<tr class='full_table'><td a='>'>x<br/>y<td><script>'<td>'</script>z</tr>"
    scanner = H._TableScanner("t")
    scanner.feed("<table id=t>" + row * 3 + "</table>")
    assert [["".join(c["text"]) for c in r["cells"]] for r in scanner.rows] == [["xy", "'<td>'z"]] * 3
    assert {"<td>", "<tr class='full_table'>"} <= set(scanner.known) and "<script>" not in scanner.known
