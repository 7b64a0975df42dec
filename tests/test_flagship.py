import pytest

from hydrodam.plans import flagship
from tests.conftest import check_against_sql


@pytest.mark.parametrize("fixture", ["sf001", "sf01", "odd"])
def test_flagship_matches_sql(spark, request, fixture):
    root = request.getfixturevalue(fixture)
    df = flagship.top_dams_connectivity(spark, root)
    check_against_sql(df, flagship.TOP_DAMS_CONNECTIVITY_SQL, root, ordered=True)


@pytest.mark.parametrize("name", ["top_dams_connectivity_all_countries", "dam_name_country_summary",
                                  "join_dams_to_reaches", "dam_key_match_rate", "orphan_dams"])
def test_dam_reach_reports_match_sql(spark, odd, name):
    df = getattr(flagship, name)(spark, odd)
    check_against_sql(df, getattr(flagship, name.upper() + "_SQL"), odd)


def test_join_key_preview_rows_come_from_join(spark, odd):
    preview = flagship.join_key_preview(spark, odd).collect()
    full = flagship.join_dams_to_reaches(spark, odd).select("dam_name", "hyriv_id", "river_name")
    assert len(preview) == min(5, full.count())
    from collections import Counter
    have = Counter(tuple(r) for r in full.collect())
    for row, n in Counter(tuple(r) for r in preview).items():
        assert have[row] >= n


def test_flagship_plan_prunes_and_pushes(spark, sf01):
    df = flagship.top_dams_connectivity(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(COUNTRY,Turkey)" in plan
    # Only the four dam columns and two reach columns are read.
    assert "struct<DAM_NAME:string,COUNTRY:string,DIS_AVG_LS:double,HYRIV_ID:bigint>" in plan
    assert "struct<REACH_ID:bigint,CSI:double>" in plan
