from nightwatch.operators import detect, parse
from nightwatch.schemas import RECORD_ID
from tests.helpers import payload, record, records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark):
    raw = records(spark, [record(i, payload(i)) for i in range(5)])
    threats = detect.detect_threats(parse.read_valid_logs(raw, distinct=False), dedupe_by=RECORD_ID)
    plan = _plan(threats)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    # Payloads are parsed whole once; single fields are looked up again in the same step, where their text starts like an object.
    assert plan.count("from_json(ArrayType") == 1
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_all_rules_share_one_shuffle_for_windows(spark):
    raw = records(spark, [record(i, payload(i)) for i in range(5)])
    found = detect.detect_all_rules(parse.read_valid_logs(raw, distinct=False), dedupe_by=RECORD_ID)
    windows = _plan(found).count("Window ")
    assert windows >= 2
    assert "CartesianProduct" not in _plan(found)
