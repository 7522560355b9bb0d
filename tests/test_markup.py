"""Test HTML table parsing. All pages are synthetic, and most are deliberately malformed."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.functions.markup import parse_closed_tables, parse_tables
from pitchledger.jobs import extraction
from pitchledger.plans import pages
from tests.mini_league import SEASON_END
from tests.support import assert_rows, create_df, read_stored_rows


def parse_table_grids(html):
    return [table.grid() for table in parse_closed_tables(html)]


def create_pages_df(spark, *html_pages):
    rows = [
        (i, f"/{i}", "League", "2030", SEASON_END, html)
        for i, html in enumerate(html_pages)
    ]
    return create_df(spark, "site_pages", rows)


def test_spanning_cells_repeat_and_short_rows_are_padded():
    html = """<table>
        <tr><th colspan=2>Who</th><th>1,000</th></tr>
        <tr><td rowspan="2">a</td><td>b</td><td>1,234</td></tr>
        <tr><td>c</td></tr>
    </table>"""
    assert parse_table_grids(html) == [
        ([["Who", "Who", "1,000"]], [["a", "b", "1234"], ["a", "c", None]])
    ]


def test_commented_tables_come_last_and_scripts_are_ignored():
    def make_table(cell):
        return f"<table><tr><td>{cell}</td></tr></table>"

    html = f"<!-- {make_table('hidden')} --><script>'{make_table('no')} <!--'</script>{make_table('shown')}"
    assert [rows for _, rows in parse_table_grids(html)] == [[["shown"]], [["hidden"]]]
    assert [table.in_comment for table in parse_tables(html)] == [False, True]


def test_ignores_tags_in_quoted_attribute_values():
    html = """<a title="<!--"></a><table><tr><td title="x <td y">1</td><td lang='</table>'>2</table>"""
    assert parse_table_grids(html) == [([], [["1", "2"]])]
    assert [table.in_comment for table in parse_tables(html)] == [False]


def test_large_colspan_is_fully_expanded():
    assert parse_table_grids("<table><tr><td colspan=1200>x</td></tr></table>") == [
        ([], [["x"] * 1200])
    ]


def test_cell_after_closed_row_starts_new_row():
    assert parse_table_grids("<table><tr><td>1</td></tr><td>2</td></tr></table>") == [
        ([], [["1"], ["2"]])
    ]


def test_extracts_team_links_from_table_with_nested_table(spark):
    links = "".join(
        f"<tr><td><a href='/en/squads/{i}'>Club {i}</a></td></tr>" for i in range(12)
    )
    html = (
        f"<table><tr><td><table><tr><td>Key</td></tr></table></td></tr>{links}</table>"
    )
    pages_df = create_df(
        spark, "site_pages", [(1, "/en/comps/9", "League", "2030", SEASON_END, html)]
    )
    actual_df = pages.team_links(pages_df).select("link_no", "team_name")
    assert_rows(actual_df, [(i + 1, f"Club {i}") for i in range(12)])


def test_link_text_is_trimmed_per_text_node():
    markup = """<A title="a > b" HREF='/x?a=1&amp;b=2'> <b>Old</b> Boys &amp; Co </a>"""
    (table,) = parse_tables(f"<table>{markup}</table>")
    assert table.links() == [("/x?a=1&b=2", "OldBoys & Co")]


@settings(database=None)
@given(
    st.lists(
        st.lists(st.text("a<>&\"'é", min_size=1), min_size=3, max_size=3), min_size=1
    )
)
def test_escaped_cells_round_trip(rows):
    body = "".join(
        "<tr>" + "".join(f"<td>{escape(cell)}</td>" for cell in row) for row in rows
    )
    assert parse_table_grids(f"<table>{body}</table>") == [([], rows)]


FRAGMENTS = (
    '<table> </table> <tr> <td> <th <thead> <!-- --> <script> rowspan=3 > x " &'.split()
)


@settings(database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_arbitrary_markup_produces_rectangular_tables(fragments):
    for table in parse_tables(" ".join(fragments)):
        header, rows = table.grid()
        assert len(set(map(len, header + rows))) <= 1


def test_recovers_malformed_tables_and_reports_fault(spark):
    table_prefix = "<table><tr><th>A</th><th>B</th></tr>"
    pages_df = create_pages_df(
        spark,
        f"{table_prefix}<tr><td>1</td><td>2</td></tr><tr><td>3</td><t",
        f"{table_prefix}<tr><td>4<table><tr><td>inner</td></tr></table></td><td>5</td></tr></table>",
        f"<!-- {table_prefix}<tr><td>6<td>7</table> -->",
        f"{table_prefix}<tr><td>sound</td></tr></table>",
        None,
    )
    assert_rows(
        pages.recover_malformed_table_rows(pages_df),
        [
            (0, 1, 1, False, "cut_off", True, ["A", "B"], ["1", "2"]),
            (0, 1, 2, False, "cut_off", False, ["A", "B"], ["3", None]),
            (1, 1, 1, False, "nested", True, ["A", "B"], ["4", "5"]),
            (2, 1, 1, True, "unclosed_cells", True, ["A", "B"], ["6", "7"]),
        ],
    )


def test_complete_rows_from_truncated_page_match_original(spark, sample_dir):
    html = max(
        (page["html"] or "" for page in read_stored_rows(sample_dir, "site_pages")[:9]),
        key=len,
    )
    original_rows = {tuple(row) for _, rows in parse_table_grids(html) for row in rows}
    truncated = [html[:end] for end in range(0, len(html), len(html) // 50)]
    recovered = (
        pages.recover_malformed_table_rows(create_pages_df(spark, *truncated))
        .where("complete")
        .collect()
    )
    assert len(recovered) > 100
    assert {tuple(row.cells) for row in recovered} <= original_rows


@pytest.mark.parametrize(
    "job", [extraction.salvage_broken_tables, extraction.salvage_damaged_pages]
)
def test_recovered_rows_have_unique_keys(spark, data_dir, job):
    rows = job(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows)


def test_recovered_fixtures_preserve_column_alignment(spark, sample_dir):
    rows = (
        extraction.salvage_damaged_pages(spark, sample_dir).where("complete").collect()
    )
    venues = [dict(zip(row.column_names, row.cells)).get("Venue", "") for row in rows]
    venue_labels = [venue.lower() for venue in venues if venue]
    assert {row.fault for row in rows} == {"cut_off", "nested", "unclosed_cells"}
    assert len(venue_labels) > 100 and set(venue_labels) <= {
        "home",
        "away",
        "neutral",
        "venue",
    }
