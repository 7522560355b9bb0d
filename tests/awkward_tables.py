"""Small test tables in which nearly every row is an edge case.

All names, pages and files are synthetic, and many are deliberately malformed. Values are sampled
from small pools, so duplicate keys, ties and dangling foreign keys are common.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from html import escape

from pitchledger.sources.schemas import PLAYER_NUMERIC_COLUMNS

LEAGUES = ["North League", "North League", "Liga Süd/50%", ""]
SEASONS = ["2021-2022", "2021-2022", "2022"]
CLUBS = [
    "Ashby",
    "Ashby",
    "ASHBY",
    "Brüll, Old Boys",
    'St. "Ann"',
    "Ёлка",
    "fc Dorn",
    "𝔘nited",
]
PLAYER_NAMES = [
    "Ana Li",
    "Ána Li",
    "A\N{COMBINING ACUTE ACCENT}na Li",
    "ANA LI",
    "Ana Lo",
    "Bo",
    "Bob",
]
NON_PLAYER_NAMES = ["Player", "Squad Total", "Opponent Total", "Jo Squadron", "", None]
NATIONS = ["qa QAA", "qa QAA", "qb QBB", " qb QBB", "", None]
DATES = ["2021-08-07", "2021-08-07", "2021-08-14", "2022-01-01", "1500-02-28"]
BAD_DATES = [
    "Date",
    "TBD",
    "2022-02-30",
    "2021-8-7",
    "07/08/2021",
    "2021-08-07 15:00",
    "",
    None,
]
TIMES = ["15:00", "9:30", "21:00 (20:00)", "15:00:00", "25:61", "24:00", "7", None]
NUMBERS = ["0", "1", "1", "2", "3.0", "2.9", "-1", "450", "900", "12345678"]
BAD_NUMBERS = ["1,204", "54%", "NaN", "1e3", "1d", ".5", "1234567890", "٣", "", None]
GOALS = ["0", "1", "1", "1", "2", "1 (4)", "1(4)", "1.0", "n/a", None]
VENUES = ["Home", "Away", "home", "AWAY", "Neutral", "neutral", "Moon", None]
FORMATIONS = ["4-4-2", "4-3-3", "4-3-3◆", None]
NOTES = [
    None,
    "",
    " padded ",
    'say "no"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    "\\",
    '"',
]
PADDING = ["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}"]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

FIXTURE_HEADERS = [
    "Date",
    "Time",
    "Comp",
    "Venue",
    "GF",
    "GA",
    "Opponent",
    "Possession",
    "Notes",
]
PLAYER_HEADERS = [
    "Unnamed: 0_level_0 Player",
    "Nation",
    "Playing Time MP",
    "Performance Gls",
]
EXTRA_HEADERS = ["Squad", "team_name", " NAME ", "G+A", "", "a,b"]


class _EdgeCaseGenerator(random.Random):
    def cell(self, *pools):
        value = self.choice([value for pool in pools for value in pool])
        return value and self.choice(PADDING) + value + self.choice(PADDING)

    def moment(self):
        hours = self.choice([0, 0, 1, 719, 720, 721, 1440, 2000])
        minutes = self.choice([0, 0, 0, 10, 20])
        return datetime(2022, 5, 16, tzinfo=UTC) + timedelta(
            hours=hours, minutes=minutes
        )

    def scrape(self):
        return {"league": self.choice(LEAGUES), "season": self.choice(SEASONS)}

    def folder(self):
        return self.choice(
            ["Ashby", "Ashby", "fc_Dorn", " Ёлка", "All_Teams", "SILVER", " ", None]
        )

    def fixture(self, league):
        return {
            "match_date": self.cell(DATES * 6, BAD_DATES),
            "kickoff": self.cell(TIMES),
            "comp": self.cell([league, league, "Cup", None]),
            "round_name": self.cell(["Matchweek 1", "Final", "", None]),
            "venue": self.cell(VENUES),
            "opponent": self.cell(
                CLUBS * 2, ["qo Ashby", "Ashbi", "Елка", "Zed", "", None]
            ),
            "referee": self.cell(PLAYER_NAMES, [None]),
            "notes": self.choice(NOTES),
            **{name: self.cell(GOALS) for name in ("gf", "ga")},
            **{
                name: self.cell(["0", "0.7", "2.5", "40", "-1", None])
                for name in ("xg", "xga")
            },
            **{
                name: self.cell(NUMBERS, BAD_NUMBERS) for name in ("poss", "attendance")
            },
            **{name: self.cell(FORMATIONS) for name in ("formation", "opp_formation")},
        }

    def player(self, league):
        return {
            "player": self.cell(PLAYER_NAMES * 2, NON_PLAYER_NAMES),
            "nationality": self.cell(NATIONS),
            "pos": self.cell(["GK", "MF,FW", "", None]),
            **{
                name: self.cell(NUMBERS * 3, BAD_NUMBERS)
                for name in PLAYER_NUMERIC_COLUMNS
            },
        }

    def raw_rows(self, make_cells):
        rows = []
        for file_id in range(-2, 60):
            metadata = {
                **self.scrape(),
                "folder": self.folder(),
                "scraped_at": self.moment(),
            }
            club = self.cell(CLUBS * 2, ["", "&", "Long " * 70, None])
            for line_no in self.sample(range(1, 140), self.randint(1, 25)):
                team_name = club if self.random() < 0.9 else None
                line = {"file_id": file_id, "line_no": line_no, "team_name": team_name}
                rows += [
                    {**metadata, **line, **make_cells(metadata["league"])}
                ] * self.choice([1, 1, 1, 3])
        self.shuffle(rows)
        return rows

    def value(self, header, league):
        row = {**self.fixture(league), **self.player(league)}
        aliases = {
            "date": "match_date",
            "time": "kickoff",
            "nation": "nationality",
            "name": "player",
        }
        last_word = (header.lower().split() or [""])[-1]
        if last_word in ("squad", "team_name"):
            return self.cell(CLUBS[:3], [None])
        return row.get(
            aliases.get(last_word, last_word),
            self.choice(["4", "4.0", " 4", "0", None]),
        )

    def csv_text(self, headers, league):
        headers = [name for name in headers if self.random() < 0.93]
        headers += self.sample(EXTRA_HEADERS, self.randint(0, 3))
        self.shuffle(headers)
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.choice(["\n", "\r\n", "\n\n"])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(headers)
        for _ in range(self.randint(0, 12)):
            record = [self.value(name, league) for name in headers]
            writer.writerow(record[: self.choice([99, 99, 99, 2])])
        text = self.choice(["", "", BOM, "\r\n"]) + buffer.getvalue()
        endings = ['"never closed\n', "," * 30, 'in"side', '"then"more', " "]
        edge_cases = [
            None,
            BOM + "\n",
            text.rstrip("\r\n"),
            *(text + end for end in endings),
        ]
        return text if self.random() < 0.7 else self.choice(edge_cases)

    def team_files(self):
        headers_by_file = {
            "x_scores_fixtures.csv": FIXTURE_HEADERS,
            "X_STANDARD_STATS.csv": PLAYER_HEADERS,
            "y_standard_stats.csv": PLAYER_HEADERS,
            "all_teams_standard_stats.csv": PLAYER_HEADERS,
            "standard_stats_scores_fixtures.csv": FIXTURE_HEADERS,
            "keeper log.csv": ["Saves", "Month"],
            "x_standard_stats.CSV": PLAYER_HEADERS,
        }
        for file_id in range(120):
            file_name = self.choice(list(headers_by_file))
            metadata = self.scrape()
            text = self.csv_text(headers_by_file[file_name], metadata["league"])
            yield (
                file_id,
                *metadata.values(),
                self.folder(),
                file_name,
                self.moment(),
                text,
            )

    def archive_files(self):
        dates = [
            "07/08/2021",
            "17/8/2021",
            "8/17/2021",
            "2021/08/07",
            "7.8.2021",
            "31 Feb 2021",
        ]
        dates += ["7 AUG 2021", "Aug 7, 2021", "0000-01-01", "2021-8-7", " 13.8.2021"]
        for file_id, *metadata, text in self.team_files():
            for iso_date in DATES:
                text = text and text.replace(iso_date, self.choice(dates))
            for header in ("Venue", "Nation"):
                text = text and text.replace(
                    header, self.choice([header, "Season", "No.", "xG", "`€`"])
                )
            yield (file_id, *metadata, text)

    def table(self, header, rows):
        body = "".join(f"<tr>{row}</tr>\n" for row in rows)
        footer = "<tfoot><tr><td>1,234</td></tr></tfoot>"
        markup = self.choice(
            [
                f"<table><thead>{header}</thead><tbody>{body}</tbody></table>",
                f"<TABLE id='t'>{header}{body}</TABLE >",
                f"<table><thead>{header}</thead>{footer}{body}</table>",
            ]
        )
        return f"<!-- {markup} -->" if self.random() < 0.3 else markup

    def data_table(self, headers, league, group_header=""):
        headers = [name for name in headers if self.random() < 0.95]

        def make_cell(name):
            span = self.choice(
                [""] * 40 + [' colspan="2"', " ROWSPAN=2", " rowspan='3' colspan=2"]
            )
            return (
                f"<td{span}><i>{escape(self.value(name, league) or '')}</i>&nbsp;</td>"
            )

        header_cells = "".join(f"<th>{name}</th>" for name in headers)
        rows = [
            "".join(map(make_cell, headers)) for _ in range(self.choice([0, 4, 12, 12]))
        ]
        return self.table(f"{group_header}<tr>{header_cells}</tr>", rows)

    def link_table(self, count):
        def make_link():
            club_index = self.randrange(len(CLUBS) + 1)
            href = f"{self.choice(['', 'https://stats.example'])}/en/squads/{club_index}?a=1&amp;b=2"
            name = escape([*CLUBS, ""][club_index])
            return f"""<td><A title="a > b" HREF='{href}'>\n <b>{name}</b> </A></td>"""

        return self.table("<tr><th>Club</th></tr>", [make_link() for _ in range(count)])

    def page(self, tables):
        script = "<script>var t = '<table><tr><td>no</td></tr></table> <!--';</script>"
        html = f"<html>{script}<table></table>{''.join(tables)}</html>"
        truncated = html[: self.randrange(len(html))]
        return (
            html
            if self.random() < 0.8
            else self.choice([None, "<p>Refused</p>", truncated, truncated])
        )

    def site_pages(self):
        group_header = '<tr><th colspan="2"></th><th colspan=2>Performance</th><th>Expected</th></tr>'
        headers = ["Player", "Nation", "Gls", "Gls", "xG", "Matches"]
        for page_id in range(40):
            metadata, league = self.scrape(), LEAGUES[0]
            if page_id % 4 == 0:
                path = f"comps/{self.randrange(6)}"
                tables = [self.link_table(count) for count in (9, 10, 14)]
            else:
                path = f"squads/{self.randrange(1, len(CLUBS) + 1)}?a=1&b=2"
                tables = [
                    self.data_table(headers, "", group_header),
                    self.data_table([*FIXTURE_HEADERS, "Match Report", ""], league),
                ]
            url = f"https://stats.example/en/{path}"
            yield (page_id, url, *metadata.values(), self.moment(), self.page(tables))

    def model(self):
        def random_count():
            return self.choice([0, 0, 1, 1, 2, 5, None])

        def make_team(team_id):
            return (
                team_id,
                self.choice(team_names),
                self.randint(1, 6),
                self.randint(1, 5),
            )

        def make_match(match_id):
            match_date = self.choice([date(2021, 8, 7), date(2021, 3, 30)])
            match_date += timedelta(self.choice([0, 0, 1, 2, 7, 30]))
            team_ids = self.randint(1, 41), self.randint(1, 41)
            comp_season_ids = self.randint(1, 6), self.randint(1, 5)
            return (
                match_id,
                match_date,
                "15:00:00",
                None,
                self.cell(VENUES),
                *team_ids,
                *comp_season_ids,
            )

        def make_result(result_id):
            match = self.choice(matches)
            match_id = self.choice([match[0]] * 30 + [401])
            team_id = self.choice([*match[5:7] * 9, 3])
            outcome = self.choice(["Victoire", "Nul", "Défaite", "nul", None])
            return (
                result_id,
                match_id,
                team_id,
                random_count(),
                random_count(),
                outcome,
            )

        team_names = [*CLUBS, " Ashby", "", "two\r\nlines", "Zed", "Ｚed"]
        matches = [make_match(match_id) for match_id in range(1, 401)]
        return {
            "competitions": list(
                enumerate([*LEAGUES[:3], "Cup", "Club Friendlies"], 1)
            ),
            "seasons": list(
                enumerate(["2021-2022", "2019-2020", "2020-2021", "2021-2022"], 1)
            ),
            "teams": [*map(make_team, range(41)), (-1, "Alone", 1, 1)],
            "players": [
                (
                    i,
                    self.choice(PLAYER_NAMES),
                    self.cell(["GK", None]),
                    self.choice(NATIONS),
                    i % 42,
                )
                for i in range(1, 201)
            ],
            "player_stats": [
                (i, self.randint(1, 201), *(random_count() for _ in range(5)))
                for i in range(1, 301)
            ],
            "football_matches": matches,
            "match_results": [make_result(result_id) for result_id in range(1, 1201)],
        }

    def report_requests(self):
        teams = [None, [], [None], ["Ashby", "Ashby", None], ["ashby"], ["", "Ёлка"]]
        nations = [None, [], [None], ["qa QAA"], ["", "qb QBB", None]]
        for request_id in range(30):
            top_n = self.choice([None, -1, 4, 999])
            chart = self.choice([None, "(All)", "Ashby"])
            yield (request_id, self.choice(teams), self.choice(nations), top_n, chart)


def generate_edge_case_tables(seed):
    generator = _EdgeCaseGenerator(seed)
    return {
        "raw_fixtures": generator.raw_rows(generator.fixture),
        "raw_player_stats": generator.raw_rows(generator.player),
        "team_files": list(generator.team_files()),
        "site_pages": list(generator.site_pages()),
        "report_requests": list(generator.report_requests()),
        **generator.model(),
        "archive_files": list(generator.archive_files()),
    }
