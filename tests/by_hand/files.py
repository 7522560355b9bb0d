import re
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

from tests.by_hand.cells import parse_date, deduplicate_by_key, parse_number, text
from tests.support import read_stored_rows

FIXTURE_HEADERS = (
    "date time comp round day venue result gf ga opponent xg xga poss attendance captain formation "
    "opp_formation referee notes team team_url"
).split()
STATS_HEADERS = (
    "team player nation pos age mp starts min 90s gls ast g_plus_a g_minus_pk pk pkatt crdy crdr "
    "team_url"
).split()


def parse_csv(content):
    """Parse CSV text into records character by character. Return None on an unclosed quote."""
    records = []
    record = []
    field = ""
    state = "line start"
    content = content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    for i, char in enumerate(content):
        if state == "quoted":
            field, state = (
                (field, "after quote") if char == '"' else (field + char, state)
            )
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "after quote")
            state = "quoted"
        elif char == ",":
            record = [*record, field]
            field = ""
            state = "field start"
        elif char == "\n":
            records += [[*record, field]] * (state != "line start")
            record, field, state = [], "", "line start"
        elif content[i : i + 2] != "\r\n":
            field, state = field + char, "plain"
    return (
        None
        if state == "quoted"
        else records + [[*record, field]] * (state != "line start")
    )


def normalize_header(header, kind):
    name = header.strip().lower().replace(" ", "_").replace("+", "_plus_")
    if kind == "standard_stats":
        name = re.sub(r"^(unnamed:_\d+_level_0_|playing_time_|performance_)", "", name)
        name = {"name": "player", "player_name": "player", "g-pk": "g_minus_pk"}.get(
            name, name
        )
    elif name == "possession":
        name = "poss"
    return "team" if name in ("squad", "team_name") else name


class ParsedFile(SimpleNamespace):
    def __init__(self, row):
        super().__init__(**row, header=[], names=[], records=None)
        name = self.file_name.lower()
        self.kind = next(
            (k for k in ("scores_fixtures", "standard_stats") if k in name), "generic"
        )
        self.combined = (self.folder or "").lower() == "all_teams" or name.startswith(
            "all_teams"
        )
        self.reason = self._read()

    def _read(self):
        if self.csv_text is None:
            return "no_text"
        lines = parse_csv(self.csv_text)
        if not lines:
            return "open_quote" if lines is None else "no_header"
        num_columns = len(lines[0])
        if any(len(line) > num_columns for line in lines):
            return "too_many_fields"
        self.header = lines[0]
        self.names = [normalize_header(header, self.kind) for header in self.header]
        padded = [(line + [""] * num_columns)[:num_columns] for line in lines[1:]]
        self.records = [[cell or None for cell in line] for line in padded]
        key_cols = {
            "standard_stats": {"player"},
            "scores_fixtures": {"date", "opponent"},
        }
        return (
            None
            if key_cols.get(self.kind, set()) <= set(self.names)
            else "missing_key_column"
        )

    def lines(self):
        return list(enumerate(self.records or [], 1))

    def get(self, cells, column):
        non_empty = (
            cell for name, cell in zip(self.names, cells) if name == column and cell
        )
        return next(non_empty, None)

    def team(self, cells):
        return (
            text(self.get(cells, "team"))
            or (text(self.folder) or "").replace("_", " ")
            or None
        )

    def key(self, cells):
        team = self.team(cells)
        if self.kind == "scores_fixtures":
            return (
                parse_date(self.get(cells, "date")),
                team,
                self.get(cells, "opponent"),
            )
        return self.league, self.season, team, text(self.get(cells, "player"))

    def numeric(self, index):
        return all(
            row[index] is None or parse_number(row[index]) is not None
            for row in self.records
        )

    def values(self, cells):
        return tuple(
            parse_number(cell) if self.numeric(i) else cell
            for i, cell in enumerate(cells)
        )

    def silver(self):
        key_fn = self.values if self.kind == "generic" else self.key
        return (
            self.lines()
            if self.reason
            else deduplicate_by_key(self.lines(), lambda line: key_fn(line[1]))
        )


@cache
def listed(data_dir, table="team_files"):
    rows = read_stored_rows(data_dir, table)
    rows.sort(key=lambda row: (row["scraped_at"], row["file_id"]))
    return [
        ParsedFile(row)
        for row in rows
        if row["file_name"].endswith(".csv")
        and row["folder"] not in ("BRONZE", "SILVER", "GOLD")
    ]


def land_bronze(files):
    for file in files:
        for line_no, cells in file.lines():
            yield file.file_id, line_no, file.folder, file.file_name, file.header, cells


def quarantine_bad_files(files):
    for file in files:
        record_count = None if file.records is None else len(file.records)
        yield file.file_id, file.kind, file.reason is None, file.reason, record_count


def canonical_headers(files):
    for file in files:
        for column_no, (header, name) in enumerate(zip(file.header, file.names), 1):
            if file.kind != "generic":
                yield file.file_id, column_no, file.kind, header, name, file.names.count(
                    name
                ) > 1


def _filter_team_stats_files(files):
    return [
        file for file in files if file.kind == "standard_stats" and not file.combined
    ]


def union_stats_files(files):
    for file in _filter_team_stats_files(files):
        for line_no, cells in file.lines():
            values = [file.get(cells, name) for name in STATS_HEADERS]
            yield file.file_id, line_no, file.league, file.season, *values


def clean_generic_files(files):
    for file in files:
        for line_no, cells in file.silver() if file.kind == "generic" else []:
            for i, value in enumerate(file.values(cells)):
                typed_values = (
                    (None, value or 0.0) if file.numeric(i) else (value, None)
                )
                yield file.file_id, line_no, i + 1, file.header[i], *typed_values


def run_tiers(files):
    candidates = [
        (file.file_id, file.key(cells))
        for file in files
        if file.kind != "generic" and not file.reason and not file.combined
        for _, cells in file.silver()
    ]
    gold_counts = Counter(
        file_id for file_id, _ in deduplicate_by_key(candidates, lambda row: row[1])
    )
    for file in files:
        counts = len(file.lines()), len(file.silver()), gold_counts[file.file_id]
        yield file.file_id, file.kind, file.reason or "ok", *counts


def files_to_top_scorers(files):
    squads = defaultdict(dict)
    for file in _filter_team_stats_files(files):
        for _, cells in file.silver():
            *squad_key, player = file.key(cells)
            if (
                squad_key[2]
                and player
                and not re.search("^Player$|Squad|Opponent", player)
            ):
                squads[tuple(squad_key)][player] = int(
                    parse_number(file.get(cells, "gls")) or 0
                )
    for squad_key, scorers in squads.items():
        yield *squad_key, *min(
            scorers.items(), key=lambda scorer: (-scorer[1], scorer[0])
        )


def stream_bronze_files(files):
    groups = defaultdict(list)
    for file in files:
        groups[file.league, file.season, file.kind].append(file)
    for key, group in groups.items():
        unreadable_count = sum(file.records is None for file in group)
        record_count = sum(len(file.lines()) for file in group)
        yield *key, len(group), unreadable_count, record_count, group[-1].scraped_at


def header_drift(files):
    expected = {
        "scores_fixtures": FIXTURE_HEADERS,
        "standard_stats": [*STATS_HEADERS, "matches"],
    }
    drift_times = defaultdict(list)
    for file in files:
        if file.kind in expected and file.records is not None:
            expected_names, name_counts = set(expected[file.kind]), Counter(file.names)
            changes = {
                "missing": expected_names - set(name_counts),
                "unknown": set(name_counts) - expected_names,
                "repeated": {name for name in name_counts if name_counts[name] > 1},
            }
            for change, columns in changes.items():
                for column in columns:
                    drift_times[file.kind, file.league, change, column].append(
                        file.scraped_at
                    )
    return [
        (*key, len(times), min(times), max(times)) for key, times in drift_times.items()
    ]
