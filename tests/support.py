"""Test helpers for building small inputs and comparing results."""

import io
import math
import uuid
import zipfile
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 7, 8, 12)

_COLUMN_DEFAULTS = {
    "fetched_at": NOON,
    "http_status": 200,
    "zone_id": 1,
    "content_type": "text/html",
    "allowed_hosts": [],
}
_READING_DEFAULTS = dict.fromkeys(
    ["descripcion", "acceso_asociado", "error", "subarea"], ""
)
_AUTO_INCREMENT_COLUMNS = (
    "snapshot_id",
    "list_id",
    "archive_id",
    "page_id",
    "file_id",
    "line_no",
)


def at(minutes=0, seconds=0):
    """Return a timestamp offset from noon on the sample day."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_column_function(spark, function, inputs, data_type="string"):
    """Apply a single-argument column function to each input and return ``{input: result}``."""
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, df.select(function(col("given"))).toArrow()[0].to_pylist()))


def fill_defaults(table, rows):
    """Return input table rows with defaults for any IDs and other non-nullable columns the test omits."""
    defaults = _COLUMN_DEFAULTS | (
        _READING_DEFAULTS if "subarea" in table.columns else {}
    )
    return [
        {
            name: (defaults | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_no) | row).get(
                name
            )
            for name in table.columns
        }
        for row_no, row in enumerate(rows, 1)
    ]


def make_table_df(spark, table, rows):
    return make_df(spark, table.schema, fill_defaults(table, rows))


def write_tables(data_dir, tables):
    """Write ``{table: rows}`` to a data directory as Parquet. Requires an active Spark session."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(fill_defaults(table, rows), schema),
            table.path_in(data_dir),
        )
    return str(data_dir)


def write_large_readings(data_dir, table, n_points=40):
    """Write a Parquet file of about 1 MB per point. Descriptions are random padding to increase the file size."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    rng = Random(3)
    Path(table.path_in(data_dir)).mkdir(parents=True)
    for point in range(n_points):
        rows = [
            {
                "idelem": point,
                "subarea": str(point % 7),
                "intensidad": float(step // (point + 1)),
            }
            | {
                "fecha_hora": at(5 * step),
                "fetched_at": at(5 * step),
                "descripcion": rng.randbytes(5000).hex(),
            }
            for step in range(110)
        ]
        path = f"{table.path_in(data_dir)}/part-{point}.parquet"
        pq.write_table(pa.Table.from_pylist(fill_defaults(table, rows), schema), path)
    return str(data_dir)


def write_landing_files(landing_dir, files):
    """Write ``{relative path: text or bytes}`` to a landing directory."""
    for name, content in files.items():
        path = Path(landing_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(landing_dir)


def make_zip(*entries, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_feed_xml(*readings):
    """Build an XML feed snapshot with one ``<pm>`` element per ``{child tag: text}`` dict."""
    elements = (
        "<pm>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in r.items()) + "</pm>"
        for r in readings
    )
    return f"<pms>{''.join(elements)}</pms>"


def local(path):
    return Path(str(path).removeprefix("file:"))


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(result, *columns):
    """Return the given columns as a sorted list of tuples, or of plain values for a single column."""
    tuples = sorted(
        (tuple(row[c] for c in columns) for row in collect_rows(result)), key=_sort_key
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df):
    """Execute a query and return the total number of rows output by its file scans."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            stack.append(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        if node_type == "FileSourceScanExec":
            n_rows += node.metrics().apply("numOutputRows").value()
    return n_rows


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs run inside the ``with`` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def count_tasks_per_stage(spark, action):
    """Run an action and return the completed task count of each executed stage, ordered by stage ID."""
    tracker = spark.sparkContext.statusTracker()
    with counting_jobs(spark):
        action()
        group_id = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stages = sorted(
        {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
    )
    return [
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, stages)
        if info and info.numCompletedTasks
    ]


def get_file_stats(directory):
    """Return the size and modification time of every file under a directory."""
    files = (path for path in local(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments, **options):
    raise SimulatedCrash


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets on the columns of ``actual``, with a tolerance for float summation order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(actual[0]) if actual else []
    actual_counts, expected_counts = (
        Counter(_hashable([row[c] for c in columns]) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"for {columns}\n   got {actual_row}\nwanted {expected_row}"


def _hashable(row):
    return tuple([tuple(value) if isinstance(value, list) else value for value in row])


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(a, b):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
