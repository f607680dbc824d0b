"""Delivered files as bytes: quoted line breaks, deliveries in several files, stops and restarts."""

import csv
import datetime as dt
import io
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from tillroll.schema import FIELDS, REQUIRED_HEADERS
from tillroll.sources.delivered_files import read_lines
from tillroll.streaming import deliveries

HEADER = ",".join(REQUIRED_HEADERS)


def _files(spark, *files):
    """(file_id, delivery_id, delivery_lines, day, text) as uploaded files; all contents are made up."""
    rows = [(f, d, n, dt.datetime(2024, 1, day), "web", None if text is None else bytearray(text.encode("latin-1"))) for f, d, n, day, text in files]
    return spark.createDataFrame(rows, deliveries.FILES_SCHEMA)


def _orders(first: int, last: int, header: str = HEADER, tail: str = "") -> str:
    return header + "\n" + "".join(f"O{i},1/1/2024,2/1/2024,Ann,,,,,1,1,0,1{tail}\n" for i in range(first, last))


def test_records_are_not_lines(spark):
    text = (
        '\r\n,Product Name, order id ,Order-ID,Sales\r\n\r\n1,"Desk, oak\r\n""wide""",A1,A2, 5 \r\n'
        '2,Café,"",A3\r\n3,NA,A4,,1,extra\r\n""\r\n'
    )
    files = _files(spark, (1, 1, 3, 1, text), (2, 1, 3, 1, None), (3, 1, 3, 1, ""), (4, 1, 3, 1, "Sales"))
    rows = read_lines(files).orderBy("line_no").select("file_id", "line_no", "product_name", "order_id", "sales", "profit").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, 'Desk, oak\r\n"wide"', "A1", " 5 ", None), (1, 2, "Café", "", None, None),
        (1, 3, "NA", "A4", "1", None), (1, 4, None, None, None, None),
    ]


@pytest.fixture()
def uploads(spark):
    """Three uploads of files, one after the other."""
    return [
        _files(spark, (1, 1, 5, 1, _orders(0, 3)), (2, 2, 4, 1, _orders(0, 4)), (3, 3, 2, 1, _orders(0, 2, "Order ID"))),
        _files(spark, (5, 1, 99, 3, _orders(4, 7)), (4, 1, 5, 2, _orders(3, 4)), (6, 4, 9, 3, _orders(0, 3)), (7, 5, 3, 3, _orders(0, 3, tail=",9"))),
        _files(spark, (8, 1, 5, 4, _orders(7, 9)), (9, 2, 4, 4, _orders(0, 4)), (10, 6, 2, 4, _orders(0, 2))),
    ]


def _land(spark, inbox, root):
    stream = deliveries.read_files(spark, inbox, files_per_batch=1)
    return deliveries.land_deliveries(spark, stream, root, f"{root}/checkpoint", min_rows=3)


def test_a_stopped_batch_is_replaced(spark, uploads, monkeypatch):
    work = tempfile.mkdtemp(prefix="tillroll-deliveries-")
    uploads[0].unionByName(uploads[1]).coalesce(1).write.parquet(f"{work}/inbox")
    decide = deliveries.decide
    monkeypatch.setattr(deliveries, "decide", lambda *a: 1 / 0)  # fails after records and waiting files were written
    with pytest.raises(Exception):
        _land(spark, f"{work}/inbox", f"{work}/out").awaitTermination()
    monkeypatch.setattr(deliveries, "decide", decide)
    _land(spark, f"{work}/inbox", f"{work}/out").awaitTermination()
    assert deliveries.read_landed_records(spark, f"{work}/out").count() == 11


def _expected(path: str) -> dict:
    """The landed records by the rules, read file by file."""
    landed, state = {}, {}
    for f in sorted(pq.read_table(path).to_pylist(), key=lambda f: (f["arrived_at"], f["file_id"])):
        first, files = state.setdefault(f["delivery_id"], (f["delivery_lines"], []))
        if files is None:
            continue
        header, *records = [r for r in csv.reader(io.StringIO(f["content"].decode("latin-1"), newline="")) if r]
        files.append((f["file_id"], header, records))
        if sum(len(r) for _, _, r in files) < first:
            continue
        state[f["delivery_id"]] = (first, None)
        if (
            sum(len(r) for _, _, r in files) < 1000 or any(set(REQUIRED_HEADERS) - set(h) for _, h, _ in files)
            or any(len(r) > len(h) for _, h, rs in files for r in rs)
        ):
            continue
        for file_id, header, records in files:
            names = [re.sub("[ -]", "_", h.strip().lower()) for h in header]
            at = [names.index(c) if c in names else len(header) for c in FIELDS]
            for i, r in enumerate(records):
                landed[file_id, i + 1] = (f["delivery_id"], file_id, i + 1, *(r[a] if a < len(r) else None for a in at))
    return landed
