"""Reports over uploads of any layout, and binding a table by its content."""

import datetime as dt

import pytest
from mizan.plans import reports
from mizan.plans.prepare import bind_roles_by_content
from mizan.plans.upload_reports import NO_RESULT, upload_reports


@pytest.fixture(scope="module")
def uploads():
    """Made-up files: a full export, one told by content alone, and two that can't be used."""
    start = dt.date(2024, 1, 1)
    full = ["order_id,order_date,customer_id,product,category,total"] + [
        f"o{i // 2},{start + dt.timedelta(days=i % 40)},c{i % 7},p{i // 2 % 3 + i % 2},k,{10 + i % 13}" for i in range(90)]
    plain = ["when,x"] + [f"{start + dt.timedelta(days=i)},{i}" for i in range(25)]
    return {1: full, 2: plain, 3: ["foo,bar", "x,y"], 4: ["order_date,total"]}


@pytest.fixture(scope="module")
def report(spark, uploads, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    rows = [(i, f"{i}.csv", "\n".join(lines).encode()) for i, lines in uploads.items()]
    spark.createDataFrame(rows, "file_id bigint, file_name string, content binary").write.parquet(f"{folder}/upload_files.parquet")
    return upload_reports(spark, folder, f"{folder}/out").collect()


def test_content_and_notes(report):
    rows = [r for r in report if r.file_id == 2]
    assert {r.item: r.amount for r in rows if r.section == "kpis"} == {"lines": 25, "total_revenue": 300}
    assert sum(r.section == "forecast" for r in rows) == 30
    assert {r.section for r in rows if r.note == NO_RESULT} >= {"top_products", "top_customers", "bought_together"}
    assert sorted((r.file_id, r.section, r.note) for r in report if r.file_id > 2) == [(3, None, "no_usable_columns"), (4, None, "empty")]


def test_wide_table_is_bound_by_content(spark):
    table = spark.createDataFrame([("a", "7", "2024-01-05", "N/A", "5"), ("b", "8", "soon", "-1", "6.5"), ("c", "x", "01/06/2024", "-2", None)],
                                  "`note.s` string, code string, `when` string, loss string, gain string")
    mapping = bind_roles_by_content(table)
    assert (mapping.get("date"), mapping.get("total")) == ("when", "gain")
    assert reports.validate(table.select("when", "gain")).get("total") == "gain"
    with pytest.raises(reports.InvalidInputError):
        reports.validate(table.select("`note.s`", "code"))
