"""Writing small inputs and comparing results."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgate.schema import MANIFEST_COLUMNS, SCHEMAS


def write_tables(folder, **rows):
    """Write every table, from lists of dicts; a table or a column that is not given is empty or null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_folder(folder, files):
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def read_folder(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def manifest_row(experiment_id, **cells):
    """The cells of a manifest row that breaks no rule, unless ``cells`` make it."""
    required = {
        "display_label": "label",
        "experiment_class": "contrast",
        "data_type": "transcriptome",
    }
    return (
        dict.fromkeys(MANIFEST_COLUMNS, "NA")
        | required
        | {"experiment_id": experiment_id}
        | cells
    )


def csv_text(header, records, line_end="\n"):
    def field(cell):
        return (
            '"' + cell.replace('"', '""') + '"' if set(cell) & set('",\r\n') else cell
        )

    return "".join(
        ",".join(field(cell or "") for cell in line) + line_end
        for line in (header, *records)
    )


def manifest_csv(*rows):
    return csv_text(
        MANIFEST_COLUMNS, [[row[column] for column in MANIFEST_COLUMNS] for row in rows]
    )


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _comparable(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{round(value, 12):.9g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """The rows of a DataFrame, an Arrow table or an iterable, in no order but with their repeats."""
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    rows = (
        zip(*(column.to_pylist() for column in rows.columns), strict=True)
        if isinstance(rows, pa.Table)
        else rows
    )
    return Counter(tuple(map(_comparable, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


@contextmanager
def answered_ahead(spark, tables_dir, queries):
    """Run small queries side by side, which is far quicker; gives a function from a name to its result."""

    def answer(query):
        return query(spark, tables_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        answers = {query.__name__: pool.submit(answer, query) for query in queries}
        yield lambda name: answers[name].result()
        pool.shutdown(cancel_futures=True)
