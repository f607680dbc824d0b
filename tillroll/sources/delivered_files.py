"""Records of comma-separated files that are stored whole, as bytes, one file per row.

Quoted fields may hold commas, doubled quotes and line breaks, so a record is not a line and a file
is read from its start. Files are spread over tasks; each task reads one file at a time and passes its
records on in small batches. Headers differ between files: names are normalized, and the first one that
gives a field's name decides where the field stands.
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_name
from tillroll.schema import FIELDS

#: Records passed on at a time.
BATCH_RECORDS = 5_000
RECORDS_SCHEMA = "file_id long, line_no int, cells array<string>"


def _read(batches: Iterator[pa.RecordBatch], encoding: str) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    schema = pa.schema([("file_id", pa.int64()), ("line_no", pa.int32()), ("cells", pa.list_(pa.string()))])
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            text = io.StringIO((content.as_py() or b"").decode(encoding), newline="")
            records = enumerate(record for record in csv.reader(text) if record)
            while part := list(itertools.islice(records, BATCH_RECORDS)):
                numbers, cells = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id] * len(part), pa.int64()), pa.array(numbers, pa.int32()), pa.array(cells, schema.field("cells").type)],
                    schema=schema,
                )


def read_records(files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """The records of ``files`` (``file_id``, ``content``): the header is line 0, records count from 1.

    Empty lines are skipped and do not count. A file without content has no records.
    """
    return files.select("file_id", "content").mapInArrow(lambda batches: _read(batches, encoding), RECORDS_SCHEMA)


def field_positions(header: Column | str, fields: Sequence[str] = FIELDS) -> Column:
    """For each field the place (from 0) of the first header name that normalizes to it, or -1."""
    names = F.transform(header, normalize_name)
    return F.array(*((F.array_position(names, F.lit(f)) - 1).cast("int") for f in fields))


def fields_at(cells: str, positions: str, fields: Sequence[str] = FIELDS) -> list[Column]:
    """The raw text of each field of a record; null where the header or the record lacks it."""
    return [F.get(cells, F.get(positions, F.lit(i))).alias(f) for i, f in enumerate(fields)]


def read_lines(files: DataFrame) -> DataFrame:
    """Every record of every file as (``file_id``, ``line_no``, the twenty fields as delivered)."""
    records = read_records(files)
    headers = records.filter("line_no = 0").select("file_id", field_positions("cells").alias("_at"))
    return records.filter("line_no > 0").join(headers, "file_id").select("file_id", "line_no", *fields_at("cells", "_at"))
