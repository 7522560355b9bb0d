"""Compare HTML parsing, CSV parsing and fuzzy matching jobs with pure-Python references."""

from datetime import date

import pytest

from pitchledger.cli import JOBS
from pitchledger.plans import tactics
from tests import mini_league
from tests.by_hand import files, open_files, pages
from tests.support import assert_rows, create_df

PAGE_JOBS = [name for name in JOBS if hasattr(pages, name)]
FILE_JOBS = [name for name in JOBS if hasattr(files, name)]
OPEN_FILE_JOBS = [name for name in JOBS if hasattr(open_files, name)]


@pytest.mark.parametrize("job_name", PAGE_JOBS)
def test_page_job_matches_reference(data_dir, job_result, job_name):
    _, rows = job_result
    assert_rows(rows, getattr(pages, job_name)(pages.stored_pages(data_dir)))


@pytest.mark.parametrize("job_name", FILE_JOBS)
def test_file_job_matches_reference(data_dir, job_result, job_name):
    _, rows = job_result
    assert_rows(rows, getattr(files, job_name)(files.listed(data_dir)))


@pytest.mark.parametrize("job_name", OPEN_FILE_JOBS)
def test_all_columns_job_matches_reference(data_dir, job_result, job_name):
    _, rows = job_result
    assert_rows(
        rows,
        getattr(open_files, job_name)(open_files.load_files_with_archive(data_dir)),
    )


def test_shootout_records_winner_of_drawn_match(spark):
    records_df = tactics.compute_shootout_records(
        create_df(spark, "raw_fixtures", mini_league.raw_fixtures())
    )
    day = date(2030, 9, 4)
    assert_rows(
        records_df,
        [("Northby Town", 1, 1, 4, 3, day), ("Vallée City", 1, 0, 3, 4, day)],
    )
