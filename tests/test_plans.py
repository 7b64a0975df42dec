"""Plan properties that matter at scale: no Cartesian products or nested-loop
joins anywhere, Python only where a job needs it, filters and column pruning
at the scans, and a per-partition group limit for per-country top-k."""

import pytest

from hydrodam.plans import exploration, flagship, impact, network, quality, statistics, systems

LAZY_JOBS = [
    (flagship, "top_dams_connectivity"), (flagship, "top_dams_connectivity_all_countries"),
    (flagship, "dam_name_country_summary"), (flagship, "join_dams_to_reaches"),
    (flagship, "dam_key_match_rate"), (flagship, "orphan_dams"),
    (exploration, "largest_dams_by_capacity"), (exploration, "dams_by_year"),
    (exploration, "register_by_year"), (exploration, "dam_sources"),
    (exploration, "basin_id_overlap"), (exploration, "sample_basin_ids"),
    (exploration, "register_under_construction"), (exploration, "parse_capacity"),
    (quality, "describe_table"), (quality, "sentinel_profile"), (quality, "repeated_keys"),
    (quality, "reach_attributes_long"),
    (statistics, "discharge_connectivity_correlation"), (statistics, "csi_discharge_trend"),
    (statistics, "approx_distinct_reaches_per_country"),
    (statistics, "approx_discharge_quantiles"), (statistics, "approx_basin_overlap"),
    (network, "reach_outlet"), (network, "dams_per_river_system"),
    (systems, "dams_per_basin_unit"), (systems, "river_system_connectivity"),
    (impact, "register_dam_name_match"),
]
PYTHON_JOBS = {"register_dam_name_match"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_pairwise_joins_and_python_only_where_needed(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_JOBS:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_per_country_limits_before_the_shuffle(spark, sf001):
    df = flagship.top_dams_connectivity_all_countries(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_scans_are_pruned(spark, sf001):
    plan = _plan(exploration.dams_by_year(spark, sf001))
    assert "ReadSchema: struct<YEAR_DAM:bigint>" in plan
    plan = _plan(exploration.largest_dams_by_capacity(spark, sf001))
    assert "Shape" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_on_dams_reach_the_scan(spark, sf001):
    for job, pushed in ((exploration.dams_by_year, "GreaterThanOrEqual(YEAR_DAM,1900)"),
                        (exploration.dams_after_2021, "GreaterThan(YEAR_DAM,2021)"),
                        (exploration.largest_dams_by_capacity, "IsNotNull(CAP_MCM)")):
        assert pushed in _plan(job(spark, sf001)).split("PushedFilters: ")[1].split("\n")[0]


def test_repeated_keys_shuffle_no_wide_rows(spark, sf001):
    exchanges = [line for line in _plan(quality.repeated_keys(spark, sf001)).split("\n") if "Exchange" in line]
    assert exchanges and all("Join" not in line and "hashpartitioning(_k" in line for line in exchanges)
