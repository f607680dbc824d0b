"""Reading delivered CSV files back into lines, as an exact round trip."""

from __future__ import annotations

import os
import tempfile

from tillroll.schema import FIELDS
from tillroll.sources.csv_files import read_delivered_csv

HEADER = ["Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment",
          "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category",
          "Product Name", "Sales", "Quantity", "Discount", "Profit"]


def _quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"') else v


def _write(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w", encoding="latin-1", newline="") as out:
        out.write(",".join(_quote(h) for h in header) + "\n")
        for r in rows:
            out.write(",".join(_quote(v) for v in r) + "\n")


def test_round_trip_with_varied_headers(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    os.makedirs(f"{folder}/feeds")
    # Lines made up for the test: accents, commas, doubled quotes, empty fields and tokens.
    base = ["O-1", "8/11/2016", "11/11/2016", " second class ", "C-2", "René Roy", "consumer", "US",
            "Salem", "Oregon", "07301", "west", "P-2", "FURNITURE", "chairs", 'Chair, 18" seat',
            "100.00", "2", "0.2", "25.00"]
    rows_a = [base, [v if i != 10 else "" for i, v in enumerate(base)], [v if i != 16 else "NA" for i, v in enumerate(base)]]
    _write(f"{folder}/feeds/a.csv", HEADER, rows_a)
    odd_header = [" Order ID" if h == "Order ID" else "profit" if h == "Profit" else "Sub Category" if h == "Sub-Category" else h
                  for h in HEADER if h != "Postal Code"] + ["Row ID"]
    rows_b = [[v for i, v in enumerate(r) if i != 10] + [str(n)] for n, r in enumerate(rows_a[:2])]
    _write(f"{folder}/feeds/b.csv", odd_header, rows_b)

    got = read_delivered_csv(spark, f"{folder}/feeds", root=folder)
    assert got.columns == ["file_name", "line_no", "received_at", *FIELDS]
    lines = {(r.file_name, r.line_no): r for r in got.collect()}
    assert sorted(lines) == [("feeds/a.csv", 1), ("feeds/a.csv", 2), ("feeds/a.csv", 3), ("feeds/b.csv", 1), ("feeds/b.csv", 2)]
    for n, r in enumerate(rows_a, start=1):
        assert [lines[("feeds/a.csv", n)][f] for f in FIELDS] == r
    b1 = lines[("feeds/b.csv", 1)]
    assert b1.postal_code is None and b1.profit == "25.00" and b1.sub_category == "chairs" and b1.order_id == "O-1"
    assert lines[("feeds/a.csv", 2)].postal_code == ""


def test_line_numbers_span_splits(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    rows = [[f"O-{i}"] + ["x"] * 19 for i in range(20000)]
    _write(f"{folder}/big.csv", HEADER, rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_delivered_csv(spark, f"{folder}/big.csv")
        assert got.rdd.getNumPartitions() >= 1
        assert spark.read.text(f"{folder}/big.csv").rdd.getNumPartitions() > 1
        pairs = sorted((r.line_no, r.order_id) for r in got.select("line_no", "order_id").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert pairs == sorted((i + 1, f"O-{i}") for i in range(20000))


def test_unnamed_first_column_and_wide_files(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    # Lines made up for the test: a row index without a name, and 64 columns before the usual ones.
    _write(f"{folder}/index.csv", ["", *HEADER], [["0", *(f"v{i}" for i in range(20))]])
    _write(f"{folder}/wide.csv", [*(f"x{i}" for i in range(64)), *HEADER], [["-"] * 64 + [f"v{i}" for i in range(20)]])
    rows = read_delivered_csv(spark, folder, root=folder).collect()
    assert sorted(r.file_name for r in rows) == ["index.csv", "wide.csv"]
    usual = dict(zip((h.lower().replace(" ", "_").replace("-", "_") for h in HEADER), (f"v{i}" for i in range(20)), strict=True))
    for r in rows:
        assert {f: r[f] for f in FIELDS} == usual
