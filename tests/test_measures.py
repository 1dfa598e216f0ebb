"""Jobs without one fixed answer: held-out accuracy, measurement shape and dashboard panels."""

from pyspark.sql import functions as F

from voltscope.operators import faults
from voltscope.schemas import SEQ_READING
from voltscope.plans import health, streams
from voltscope.sources.tables import read_table


def test_dashboard_has_every_panel(spark, data_root):
    got = health.dashboard_refresh(spark, f"{data_root}/sf0.1")
    panels = {r.panel for r in got.select("panel").distinct().collect()}
    assert panels == {"ingestion_rate", "latency_p99", "records_in", "records_out", "error_rate",
                      "anomaly_counts", "dead_letter_backlog"}
    graded = got.filter(F.col("panel").isin("latency_p99", "error_rate", "dead_letter_backlog"))
    assert graded.filter(F.col("value").isNotNull() & F.col("level").isNull()).count() == 0


def test_detection_latency_covers_every_message(spark, data_root):
    folder = f"{data_root}/sf0.001"
    row = streams.detection_latency_p99(spark, folder, slices=3).first()
    assert row.records == read_table(spark, folder, "reading_messages").count()
    assert row.batches == 3 and 0 < row.p99_ms <= row.max_ms
    assert row.meets_requirement == (row.p99_ms <= row.requirement_ms)
