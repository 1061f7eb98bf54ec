"""Jobs whose result is a property rather than a fixed table: the gate, the year ranges, the refresh."""

from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import checks, warehouse
from starmart.schema import SOURCES


def test_quality_gate_publishes_clean_rows(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    root = str(tmp_path / "gate")
    report = {r.table_name: r for r in checks.quality_gate(spark, folder, root).collect()}
    assert set(report) == set(SOURCES)
    published = {}
    for name, r in report.items():
        assert r.rows_in == spark.read.parquet(f"{folder}/{name}.parquet").count()
        assert r.rows_published == r.rows_in - r.rows_quarantined
        good, bad = checks.gate_outputs(spark, root, name)
        assert good.count() == r.rows_published and bad.count() == r.rows_quarantined
        assert bad.where(F.size("broken_rules") == 0).count() == 0
        published[name] = good
    assert sum(r.rows_quarantined for r in report.values()) > 0
    for name, r in report.items():
        reported = checks.flagged_sources({n: spark.read.parquet(f"{folder}/{n}.parquet") for n in SOURCES})[name]
        assert r.rows_quarantined == reported.where(F.size("broken_rules") > 0).count()
    # What is published breaks no rule of its own row; a parent may have been quarantined.
    for name, df in published.items():
        own_rules = quality.flag_rows(df, SOURCES[name])
        assert own_rules.where(F.size("broken_rules") > 0).count() == 0, name


def test_two_run_refresh_keeps_early_facts(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    early = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.refresh(spark, folder, early, as_of="2022-01-01 00:00:00")
    first = {(r.item_id, r.payment_id): r for r in warehouse.facts(early).collect()}
    warehouse.refresh(spark, folder, early, as_of=None)
    after = {(r.item_id, r.payment_id): r for r in warehouse.facts(early).collect()}
    assert first and all(after[k] == v for k, v in first.items())
    assert len({k[0] for k in after}) == warehouse.facts(early).select("item_id").distinct().count()
    full = {(r.item_id, r.payment_id) for r in warehouse.fact_sales(spark, folder).collect()}
    # Only orders cancelled after the early cut differ, and every line loaded late loads in full.
    assert full - set(after) <= {k for k in full if k[0] in {i for i, _ in first}}
    assert {k for k in after if k not in first} <= full
