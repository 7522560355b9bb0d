"""A synthetic five-match league, small enough to verify by hand."""

import csv
from datetime import UTC, datetime, timedelta

FIXTURES_CSV = """\
Date,Time,Comp,Venue,GF,GA,Opponent,team_name
2030-08-10,15:00,League,Home,2,0,St. Ann's,Northby Town
2030-08-10,15:00,League,Away,0,2,Northby Town,St. Ann's
2030-08-17,17:30 (16:30),League,Home,1,1,Northby Town,Vallée City
2030-08-17,17:30 (16:30),League,Away,1,1,Vallée City,Northby Town
Date,Time,Comp,Venue,GF,GA,Opponent,Northby Town
2030-08-24,15:00,League,Home,3,1,Vallée City,St. Ann's
2030-08-24,15:00,League,Away,1,3,St. Ann's,Vallée City
2030-09-04,20:00,Cup,Neutral,1 (4),1 (3),eng Vallée City,Northby Town
2030-09-04,20:00,Cup,Neutral,1 (3),1 (4),eng Northby Town,Vallée City
2030-09-11,20:00,Cup,Away,0,2,nl Polder FC,St. Ann's
"""
ALL_MATCHES_TABLE = [
    ("Northby Town", 5, 4, 2, 2, 3, 1, 2, 0),
    ("Polder FC", 3, 2, 0, 2, 1, 1, 0, 0),
    ("St. Ann's", 3, 3, 5, -2, 3, 1, 0, 2),
    ("Vallée City", 2, 3, 5, -2, 3, 0, 2, 1),
]
LEAGUE_TABLE = [
    ("Northby Town", 4, 3, 1, 2, 2, 1, 1, 0),
    ("St. Ann's", 3, 3, 3, 0, 2, 1, 0, 1),
    ("Vallée City", 1, 2, 4, -2, 2, 0, 1, 1),
]
SEASON_END = datetime(2031, 6, 1, tzinfo=UTC)


def make_raw_row(file_id, line_no=1, hours=0, **cells):
    """Build a raw row for this league, scraped `hours` hours after the end of the season."""
    scraped_at = SEASON_END + timedelta(hours=hours)
    metadata = {"league": "League", "season": "2030", "scraped_at": scraped_at}
    return {"file_id": file_id, "line_no": line_no, **metadata, **cells}


def raw_fixtures():
    columns = (
        "match_date",
        "kickoff",
        "comp",
        "venue",
        "gf",
        "ga",
        "opponent",
        "team_name",
    )
    _, *records = csv.reader(FIXTURES_CSV.splitlines())
    return [
        make_raw_row(1, line_no, **dict(zip(columns, record)))
        for line_no, record in enumerate(records, 1)
    ]
