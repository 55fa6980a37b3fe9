"""Every query with reference SQL equals DuckDB's answer on the same tables."""

import pytest

from lakecurate.plans import changes, gold, layers, reference_sql, registry
from oracle import compare

PLAN_MODULES = [registry, layers, changes, gold]
STATEMENTS = reference_sql.statements()
QUERY_STATEMENTS = {n: s for n, s in STATEMENTS.items() if not n.endswith("_measures")}


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_STATEMENTS))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    problems = compare(plan(name)(spark, tables_dir), tables_dir, STATEMENTS[name])
    assert not problems, problems


MEASURES = {
    "dq_summary_measures": registry.dq_summary,
    "quality_job_measures": layers.quality_job,
    "dq_metrics_sink_measures": layers.dq_metrics_sink_job,
}
