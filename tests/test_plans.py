"""Plan shape: no Python in any plan, no exchange in row-local jobs, pushed filters."""

import pytest

from keyrelay.operators import case_stats as C
from keyrelay.operators import changes as X
from keyrelay.operators import messages as M
from keyrelay.operators import party_docs as P
from keyrelay.operators import relocation as R
from keyrelay.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return data_root + "/sf0.001"


def test_row_local_jobs_do_not_shuffle(spark, small):
    party = read_table(spark, small, "case_party")
    alerts = read_table(spark, small, "alert_messages")
    cases = read_table(spark, small, "case_messages")
    for df in (R.fill_key(party), R.sync_key(party), R.undo_copy(party), R.cleanup_source(party),
               P.rows_needing_sync(party), M.message_transaction_stats(alerts),
               M.message_alert_stats(alerts), C.case_stats(cases)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_window_filters_reach_the_scan(spark, small):
    versions = read_table(spark, small, "report_version")
    plan = _plan(X.version_changes(versions, X.ChangeWindow(1, 2), "STR"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(scn,1)" in plan
    assert "EqualTo(subcategory,STR)" in plan


def test_nested_fields_are_pruned(spark, small):
    alerts = read_table(spark, small, "alert_messages")
    plan = _plan(M.message_transaction_stats(alerts))
    assert "fcAlertTransactionRelationship" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_document_parse_happens_once_per_column(spark, small):
    party = read_table(spark, small, "case_party")
    plan = _plan(P.rows_needing_sync(party))
    operators = [line for line in plan.splitlines()
                 if "parseJson(concat([, case_party_details" in line]
    assert len(operators) == 1 and "Project" in operators[0]
    assert "Generate" in plan and "Filter (" not in plan
