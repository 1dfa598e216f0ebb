import pytest
from voltscope.plans import health
from voltscope.sources.tables import read_table


def test_dashboard_reductions_follow_the_panels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = health.dashboard_reductions(spark, folder).collect()
    counts = health.anomaly_counts(spark, folder).toPandas().sort_values("window_start")
    found = {r.labels["severity"]: (r.last, r.max, r.sum) for r in rows if r.panel == "anomaly_counts"}
    assert found == {s: (g.anomalies.iloc[-1], None, g.anomalies.sum()) for s, g in counts.groupby("severity")}
    rates = health.ingestion_rate(spark, folder).toPandas().sort_values("window_start")
    rates["key"] = [tuple(sorted(dict(m).items())) for m in rates["labels"]]
    found = {tuple(sorted(r.labels.items())): (r.last, r.max, r.sum) for r in rows if r.panel == "ingestion_rate"}
    assert found == {k: (g.rate.iloc[-1], g.rate.max(), None) for k, g in rates.groupby("key")}
