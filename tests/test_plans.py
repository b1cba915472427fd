"""Physical plans: band joins are equi-joins, no Python evaluation, scans are pruned."""

import pytest

from tidewatch.plans import investigations, security
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import table_path
from tidewatch.sources.tables import finished_versions, latest_version


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [security.correlate_config_failure,
                                 security.correlate_config_failure_exact,
                                 security.correlate_lateral_movement,
                                 security.correlate_exfiltration,
                                 security.correlate_brute_force_failure,
                                 investigations.failure_evidence_timeline])
def test_no_nested_loop_join(spark, tiny, job):
    p = plan(job(spark, tiny))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


@pytest.mark.parametrize("job", [lambda s, d: Layers(s, d).correlations, lambda s, d: Layers(s, d).alerts,
                                 investigations.suspicious_exports])
def test_no_python_evaluation(spark, tiny, job):
    p = plan(job(spark, tiny))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_scan_reads_only_needed_columns(spark, tiny):
    p = plan(security.correlate_lateral_movement(spark, tiny))
    scans = [line for line in p.splitlines() if "FileScan" in line]
    assert scans and all("device_type" not in s and "risk_score" not in s for s in scans)


def test_a_second_run_replaces_the_published_table(spark, tiny):
    base = table_path(spark, tiny, "all_alerts")
    before = len(finished_versions(spark, base))
    rows = [security.all_alerts(spark, tiny).count() for _ in range(2)]
    assert len(finished_versions(spark, base)) == before + 2
    assert rows[0] == rows[1] == latest_version(spark, base).count() == Layers(spark, tiny).alerts.count()
