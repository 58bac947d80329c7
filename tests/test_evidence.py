"""Per-cell evidence reports against reference SQL."""

import pytest

from gridpulse.plans import evidence as ev
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (ev.grid_evidence, ev.GRID_EVIDENCE_SQL, ["grid_id"]),
    (ev.attention_package, ev.ATTENTION_PACKAGE_SQL, ["rank"]),
    (ev.evidence_severity, ev.EVIDENCE_SEVERITY_SQL, ["grid_id"]),
    (ev.review_anomalies, ev.REVIEW_ANOMALIES_SQL, ["grid_id"]),
    (ev.explain_grids, ev.EXPLAIN_GRIDS_SQL, ["grid_id"]),
    (ev.investigation_brief, ev.INVESTIGATION_BRIEF_SQL, ["grid_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root), connect(root), sql, key=key, rel=1e-7, abs_tol=1e-7)
