"""All three exports conformed into one table; the upload audit table."""

from mizan.plans import channels


def test_role_mapping_rows(spark, data_root):
    rows = channels.role_mappings(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 54
    shop = {r.role: r.column_name for r in rows if r.table_name == "shop_export"}
    assert (shop["total"], shop["unit_price"], shop["quantity"], shop["ad_spend"], shop["stock"]) == (
        "net_value", "rate", "units", "marketing_cost", "on_hand")
    arabic = {r.role: r.column_name for r in rows if r.table_name == "arabic_lines"}
    english = {r.role: r.column_name for r in rows if r.table_name == "order_lines"}
    assert arabic == english


def test_multi_channel_table_is_partitioned_by_channel(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    out = channels.multi_channel_sales(spark, tables, scratch)
    counts = {r.channel: r["count"] for r in out.groupBy("channel").count().collect()}
    assert set(counts) == {"order_lines", "shop_export", "arabic_lines"}
    from mizan.plans.prepare import prepare_sales
    from mizan.sources.exports import read_table
    for t in counts:
        assert counts[t] == prepare_sales(read_table(spark, tables, t)).count()
    import os
    folders = {f for f in os.listdir(f"{scratch}/sales") if f.startswith("channel=")}
    assert folders == {"channel=arabic_lines", "channel=order_lines", "channel=shop_export"}
    assert spark.read.parquet(f"{scratch}/role_mapping").count() == 54


def test_partitioned_write_keeps_other_folders_and_settings(spark, scratch):
    from mizan.sinks.writers import write_partitioned
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit, None)
    rows = spark.range(100).selectExpr("id", "id % 3 as part").coalesce(1)
    write_partitioned(rows, f"{scratch}/t", "part", 3)
    write_partitioned(rows.where("part = 1 and id < 50"), f"{scratch}/t", "part", 3)
    counts = {r.part: r["count"] for r in spark.read.parquet(f"{scratch}/t").groupBy("part").count().collect()}
    assert counts == {0: 34, 1: 17, 2: 33}
    assert spark.conf.get(limit, None) == before


def test_channel_kpis(spark, data_root):
    rows = {r.channel: r for r in channels.channel_kpi_comparison(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"order_lines", "shop_export", "arabic_lines"}
    assert all(r.total_orders > 0 and r.total_customers > 0 for r in rows.values())


def test_channel_monthly_revenue_matches_each_export(spark, data_root):
    from mizan.operators import breakdowns
    from mizan.plans.prepare import prepare_sales
    from mizan.sources.exports import read_table
    tables = f"{data_root}/sf0.001"
    got = {(r.channel, r.month): (r.revenue, r.orders) for r in channels.channel_monthly_revenue(spark, tables).collect()}
    for t in ("order_lines", "shop_export", "arabic_lines"):
        sales = prepare_sales(read_table(spark, tables, t))
        rev = {r.month: r.revenue for r in breakdowns.monthly_revenue(sales).collect()}
        orders = {r.month: r.orders for r in breakdowns.monthly_orders(sales).collect()}
        assert {m: v for (c, m), v in got.items() if c == t} == {m: (rev[m], orders[m]) for m in rev}
