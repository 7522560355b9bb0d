import re
from datetime import datetime
from functools import cache

from tests.by_hand.cells import deduplicate_by_key, parse_number, text
from tests.by_hand.files import listed

FORMATS = {
    "Y-M-D": "%Y-%m-%d",
    "Y/M/D": "%Y/%m/%d",
    "M/D/Y": "%m/%d/%Y",
    "D/M/Y": "%d/%m/%Y",
    "M.D.Y": "%m.%d.%Y",
    "D.M.Y": "%d.%m.%Y",
    "D Mon Y": "%d %b %Y",
    "Mon D, Y": "%b %d, %Y",
}
MEASURES = {
    "scores_fixtures": "gf ga xg xga poss attendance".split(),
    "standard_stats": (
        "age mp starts min 90s gls ast g_plus_a g_minus_pk pk pkatt crdy crdr "
        "xg npxg xag npxg_plus_xag prgc prgp prgr"
    ).split(),
}
KEYS = {
    "scores_fixtures": ("date", "team", "opponent"),
    "standard_stats": ("player", "team"),
}


def load_files_with_archive(data_dir):
    tables = ("team_files", "archive_files")
    files = [(table, file) for table in tables for file in listed(data_dir, table)]
    return sorted(
        files, key=lambda entry: (entry[1].scraped_at, entry[0], entry[1].file_id)
    )


@cache
def _read(cell, name):
    try:
        return datetime.strptime(cell, FORMATS[name]).date() if cell and name else None
    except ValueError:
        return None


def _detect_date_format(file):
    date_cells = [text(file.get(cells, "date")) for _, cells in file.lines()]
    counts = {
        fmt: sum(bool(_read(cell, fmt)) for cell in date_cells)
        for fmt in (None, *FORMATS)
    }
    return max(counts, key=counts.get)


def detect_date_formats(files):
    for source, file in files:
        if file.kind == "scores_fixtures":
            date_format = _detect_date_format(file)
            for line_no, cells in file.lines():
                cell = text(file.get(cells, "date"))
                yield source, file.file_id, line_no, cell, date_format, _read(
                    cell, date_format
                )


def _parse_row(file, cells, date_format):
    row = {name: file.get(cells, name) for name in file.names} | {
        "team": file.team(cells)
    }
    is_fixture = file.kind == "scores_fixtures"
    for name, cell in row.items():
        if name in MEASURES[file.kind]:
            cleaned = (
                re.sub(r" \([0-9]+\)$", "", text(cell) or "")
                if name in ("gf", "ga")
                else cell
            )
            row[name] = parse_number(cleaned) or 0.0
        elif is_fixture and name == "date":
            parsed_date = _read(text(cell), date_format)
            row[name] = parsed_date and parsed_date.isoformat()
        elif is_fixture and name == "time":
            time_match = re.match("([01]?[0-9]|2[0-3]):[0-5][0-9]", text(cell) or "")
            row[name] = time_match and f"{time_match[0]:0>5}:00"
        elif not is_fixture and name in ("player", "nation", "pos"):
            row[name] = text(cell)
    return row


def _build_silver_rows(file):
    date_format = _detect_date_format(file)
    lines = [
        (line_no, _parse_row(file, cells, date_format))
        for line_no, cells in file.lines()
    ]
    return (
        lines
        if file.reason
        else deduplicate_by_key(
            lines, lambda line: tuple(map(line[1].get, KEYS[file.kind]))
        )
    )


def _split_columns_by_type(kind, row, names):
    measure_cols = sorted(set(names) & set(MEASURES[kind]))
    text_cols = sorted(set(names) - set(measure_cols))
    return (
        measure_cols,
        [row.get(name, 0.0) for name in measure_cols],
        text_cols,
        list(map(row.get, text_cols)),
    )


def silver_all_columns(files):
    for source, file in files:
        for line_no, row in _build_silver_rows(file) if file.kind in KEYS else []:
            yield source, file.file_id, line_no, file.kind, *_split_columns_by_type(
                file.kind, row, row
            )


def files_to_gold_csv(files):
    for kind, key_cols in KEYS.items():
        candidates = [
            ((source, file.file_id, line_no, kind, file.league, file.season), row)
            for source, file in files
            if file.kind == kind and not file.reason and not file.combined
            for line_no, row in _build_silver_rows(file)
        ]
        names = {name for _, row in candidates for name in row}
        dedup_scope = slice(4, 6 if kind == "standard_stats" else 4)
        for lineage, row in deduplicate_by_key(
            candidates,
            lambda entry: (entry[0][dedup_scope], *map(entry[1].get, key_cols)),
        ):
            yield *lineage, *_split_columns_by_type(kind, row, names)
