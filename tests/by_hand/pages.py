import csv
import io
import re
from collections import defaultdict
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace

from tests.by_hand import files
from tests.by_hand.cells import parse_date, deduplicate_by_key, goals, text
from tests.support import read_stored_rows

# Table kind -> (pattern the header must match, pattern for columns to drop).
KINDS = {
    "standard_stats": (
        "nation|pos|age|born|gls|ast",
        "^Expected|^Progression|^Per 90 Minutes|^Matches$",
    ),
    "scores_fixtures": ("date|opponent|result|gf|ga|venue", r"(?i)mr|match\s*report"),
}


class TableParser(HTMLParser):
    """Event-driven parser that collects the rows and cells of tables with a closing tag."""

    def __init__(self, markup):
        super().__init__()
        self.closed, self.comments = [], []
        self.table = self.cell = self.link = None
        self.feed(markup)

    def handle_comment(self, data):
        self.comments.append(data)

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table":
            self.table, self.section = (
                SimpleNamespace(rows=defaultdict(list), links=[]),
                "tbody",
            )
        elif self.table is None:
            return
        elif tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self.table.rows[self.section].append([])
        elif tag in ("td", "th"):
            self.cell = SimpleNamespace(tag=tag, text="", attrs=attrs)
            self.table.rows[self.section][-1].append(self.cell)
        elif tag == "a":
            self.link = SimpleNamespace(href=attrs.get("href", ""), text="")
            self.table.links.append(self.link)

    def handle_endtag(self, tag):
        if tag == "table" and self.table:
            self.closed.append(self.table)
            self.table = None
        elif tag in ("thead", "tfoot"):
            self.section = "tbody"
        elif tag in ("td", "th"):
            self.cell = None
        elif tag == "a":
            self.link = None

    def handle_data(self, data):
        if self.cell:
            self.cell.text += data
        if self.link:
            self.link.text += data.strip()


def closed_tables(html):
    parser = TableParser(html or "")
    commented = [
        (True, table)
        for comment in parser.comments
        for table in TableParser(comment).closed
    ]
    return [(False, table) for table in parser.closed] + commented


def _build_cell_grid(rows):
    grid = [{} for _ in rows]
    for y, row in enumerate(rows):
        for cell in row:
            x = min(set(range(len(grid[y]) + 1)) - set(grid[y]))
            for spanned_row in grid[y : y + int(cell.attrs.get("rowspan", 1))]:
                for offset in range(int(cell.attrs.get("colspan", 1))):
                    spanned_row.setdefault(
                        x + offset, " ".join(cell.text.split()) or None
                    )
    return grid


def _read(table_no, in_comment, table):
    head, body, foot = (
        _build_cell_grid(table.rows[name]) for name in ("thead", "tbody", "tfoot")
    )
    if not head:
        for row in table.rows["tbody"]:
            if {cell.tag for cell in row} != {"th"}:
                break
            head.append(body.pop(0))
    columns = range(max(x for row in head + body + foot for x in row) + 1)

    def get_header(x, level):
        return head[level].get(x) or f"Unnamed: {x}" + f"_level_{level}" * (
            len(head) > 1
        )

    def strip_thousands_separators(cell):
        return (
            cell.replace(",", "")
            if re.fullmatch("[0-9]{1,3}(,[0-9]{3})+", cell or "")
            else cell
        )

    return SimpleNamespace(
        table_no=table_no,
        in_comment=in_comment,
        depth=len(head),
        names=[
            " ".join(get_header(x, level) for level in range(len(head)))
            for x in columns
            if head
        ],
        rows=[
            [strip_thousands_separators(row.get(x)) for x in columns]
            for row in body + foot
        ],
    )


@cache
def stored_pages(data_dir):
    pages = [SimpleNamespace(**row) for row in read_stored_rows(data_dir, "site_pages")]
    for page in pages:
        page.closed = closed_tables(page.html)
        non_empty = [
            entry for entry in page.closed if any(map(any, entry[1].rows.values()))
        ]
        page.tables = [
            _read(table_no, *entry) for table_no, entry in enumerate(non_empty, 1)
        ]
    return sorted(pages, key=lambda page: (page.fetched_at, page.page_id))


def _get_latest_pages(pages):
    return {page.url: page for page in pages}


def _select_tables(page):
    for kind, (header_pattern, drop_pattern) in KINDS.items():
        for table in page.tables if page else []:
            if re.search(header_pattern, " ".join(table.names).lower()):
                keep_indices = [
                    x
                    for x, name in enumerate(table.names)
                    if not re.search(drop_pattern, name)
                ]
                names, *rows = (
                    [row[x] for x in keep_indices] for row in [table.names, *table.rows]
                )
                yield kind, table.table_no, names, rows
                break


def extract_team_links(pages):
    for page in _get_latest_pages(pages).values():
        for _, table in page.closed if "/en/comps/" in page.url else []:
            links = [link for link in table.links if "/en/squads/" in link.href]
            if len(links) >= 10:
                resolved = [
                    (re.sub("^/", "https://stats.example/", a.href), a.text)
                    for a in links
                ]
                for link_no, (url, name) in enumerate(
                    deduplicate_by_key(resolved, lambda link: link[0]), 1
                ):
                    yield page.page_id, url, page.league, page.season, name, link_no
                break


def extract_table_headers(pages):
    for page in pages:
        for table in page.tables:
            yield page.page_id, table.table_no, table.in_comment, table.depth, len(
                table.rows
            ), table.names


def extract_table_rows(pages):
    for page in pages:
        for table in page.tables:
            for row_no, cells in enumerate(table.rows, 1):
                yield page.page_id, table.table_no, row_no, cells


def classify_tables(pages):
    return [
        (page.page_id, *selected[:3])
        for page in pages
        for selected in _select_tables(page)
    ]


def extract_team_tables(pages):
    for comp_page_id, url, *team_metadata, _ in extract_team_links(pages):
        page = _get_latest_pages(pages).get(url)
        for kind, _, names, rows in _select_tables(page):
            for row_no, cells in enumerate(rows, 1):
                yield comp_page_id, url, kind, row_no, *team_metadata, page.page_id, names, cells


def _slugify(name):
    return re.sub(r"[^\w -]", "", name).strip().replace(" ", "_")


def run_extract(pages):
    for *link, _ in extract_team_links(pages):
        page = _get_latest_pages(pages).get(link[1])
        is_missing = not page or page.html is None
        status = "no_page" if is_missing else "ok" if page.tables else "no_tables"
        row_counts = {kind: len(rows) for kind, _, _, rows in _select_tables(page)}
        yield *link, _slugify(link[4]), status, *(
            row_counts.get(kind, 0) for kind in KINDS
        )


def _to_csv_text(rows):
    out = io.StringIO()
    writer = csv.DictWriter(out, list({name: None for row in rows for name in row}))
    writer.writeheader()
    writer.writerows(rows)
    return out.getvalue()


def pages_to_tiers(pages):
    link_numbers = {link[:2]: link[5] for link in extract_team_links(pages)}
    candidates = defaultdict(lambda: defaultdict(list))
    rows_by_file = defaultdict(list)
    for (
        comp_page_id,
        url,
        kind,
        _,
        *league_season,
        team,
        _,
        names,
        cells,
    ) in extract_team_tables(pages):
        row = dict(zip(names, cells)) | {"team_name": team, "team_url": url}
        candidates[*league_season, _slugify(team), kind][
            comp_page_id, link_numbers[comp_page_id, url]
        ].append(row)
    for (*league_season, slug, kind), rows_by_link in candidates.items():
        for prefix in (slug, "all_teams"):
            rows_by_file[*league_season, f"{prefix}_{kind}.csv"] += rows_by_link[
                max(rows_by_link)
            ]
    parsed_files = [
        files.ParsedFile(
            dict(
                zip(("league", "season", "file_name"), key),
                file_id=i,
                folder=None,
                csv_text=_to_csv_text(rows),
            )
        )
        for i, (key, rows) in enumerate(sorted(rows_by_file.items()))
    ]
    for file, (_, kind, *counts) in zip(parsed_files, files.run_tiers(parsed_files)):
        yield file.league, file.season, file.file_name, kind, file.combined, *counts


def pages_to_league_table(pages):
    fetch_order = {page.page_id: i for i, page in enumerate(pages)}
    fixtures = []
    extracted = extract_team_tables(pages)
    for *link, kind, row_no, league, season, team, page_id, names, cells in extracted:
        if kind == "scores_fixtures":
            row = defaultdict(lambda: None, zip(names, cells))
            key = (*link, row["Date"], row["Opponent"])
            fixtures.append(
                (key, (fetch_order[page_id], row_no), league, season, text(team), row)
            )
    scores = {}
    sorted_fixtures = sorted(
        deduplicate_by_key(fixtures, lambda entry: entry[0]), key=lambda entry: entry[1]
    )
    for _, _, league, season, team, row in sorted_fixtures:
        opponent = re.sub("^[a-z]{2,3} ", "", row["Opponent"] or "")
        if (
            parse_date(row["Date"])
            and team
            and opponent not in ("", team)
            and row["Comp"] == league
        ):
            sides = [(team, goals(row["GF"])), (opponent, goals(row["GA"]))]
            venue = (row["Venue"] or "").lower()
            home, away = {"home": sides, "neutral": sorted(sides)}.get(
                venue, sides[::-1]
            )
            scores[league, season, row["Date"], home[0], away[0]] = home[1], away[1]
    results_by_team = defaultdict(list)
    for (league, season, _, home, away), score in scores.items():
        results_by_team[league, season, home].append(score)
        results_by_team[league, season, away].append(score[::-1])
    for key, results in results_by_team.items():
        scored, conceded = map(sum, zip(*results))
        wins = sum(a > b for a, b in results)
        draws = sum(a == b for a, b in results)
        counts = len(results), wins, draws, len(results) - wins - draws
        yield *key, 3 * wins + draws, scored, conceded, scored - conceded, *counts
