"""Test the physical plan properties that jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from pitchledger import runtime
from pitchledger.cli import JOBS
from pitchledger.jobs import analysis, dashboard
from pitchledger.plans import pages
from pitchledger.plans.reports import Selection
from pitchledger.sources.tables import read_table
from tests.support import physical_plan, settings

REPORT_MODULES = (dashboard.__name__, analysis.__name__)
REPORTS = [name for name, job in JOBS.items() if job.__module__ in REPORT_MODULES]
# These jobs merge partial counts or sketches into one row, so a single partition is allowed.
GLOBAL_AGGREGATES = {"player_count", "overview", "approx_frequent_values"}


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_distributed_and_in_the_jvm(
    spark, awkward_dir, nothing_is_small, name
):
    plan = physical_plan(JOBS[name](spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|Python|Pandas|InArrow", plan)
    assert name in GLOBAL_AGGREGATES or "SinglePartition" not in plan


def test_selection_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    selection = Selection(teams=["Ashby"], nationalities=["qa QAA"])
    plan = physical_plan(dashboard.top_scorers(spark, awkward_dir, selection))
    assert "EqualTo(team,Ashby)" in plan and "EqualTo(nationality,qa QAA)" in plan
    assert "struct<player_id:bigint,goals:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_scrapes_are_deduplicated_before_shuffle(spark, awkward_dir):
    plan = physical_plan(analysis.formation_matchups(spark, awkward_dir))
    assert re.search(
        r"Exchange hashpartitioning\(match_date.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "notes" not in plan


def test_csv_text_is_split_into_records_only_once(spark, awkward_dir):
    plan = physical_plan(JOBS["canonical_headers"](spark, awkward_dir))
    assert plan.count("regexp_replace(csv_text") == 1


def test_get_latest_fetches_prunes_html_column(spark, awkward_dir):
    fetches_df = pages.get_latest_fetches(read_table(spark, awkward_dir, "site_pages"))
    assert "html" not in physical_plan(fetches_df)


def mock_cluster_session(**conf):
    """Return a mock SparkSession with a placeholder cluster master URL."""
    context = SimpleNamespace(master="spark://example:7077", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_shared_checkpoint_dir():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.resolve_run_folder(session, "step").startswith("hdfs:///shared/")
    assert session.sparkContext.folder == "hdfs:///shared"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_cluster_session())
