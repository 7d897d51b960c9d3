"""Domain tables: expected schemas, loading with schema checks, de-duplication.

Every table is stored as Parquet under one base folder as ``<name>.parquet``
(a file or a folder of files). ``load`` checks that each expected column is
present with the expected type and selects the columns in schema order, so a
renamed or retyped upstream column fails fast instead of producing wrong
numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.session import use_utc

TAG_FIELDS = ("created_for_user", "kind", "label", "os", "owned_by", "project", "trust_domain",
              "worker_implementation", "test_suite", "test_platform", "test_variant")

SCHEMAS: dict[str, str] = {
    "ci_tasks": (
        "task_id string, task_group_id string, task_queue_id string, scheduler_id string, "
        "submission_date date, tags struct<" + ", ".join(f"{f}: string" for f in TAG_FIELDS) + ">"
    ),
    "task_runs": (
        "task_id string, run_id bigint, state string, reason_created string, reason_resolved string, "
        "scheduled timestamp, started timestamp, resolved timestamp, worker_group string, "
        "worker_id string, submission_date date"
    ),
    "run_costs": "task_id string, run_id bigint, run_cost double, submission_date date",
    "task_defs": (
        "taskId string, taskGroupId string, taskQueueId string, provisionerId string, workerType string, "
        "schedulerId string, projectId string, priority string, retries bigint, requires string, "
        "dependencies array<string>, routes array<string>, scopes array<string>, extra string, "
        "metadata string, payload string, tags string, created timestamp, deadline timestamp, "
        "expires timestamp, submission_date date"
    ),
    "worker_costs": (
        "project string, name string, zone string, instance_id string, total_cost double, "
        "usage_start_date date"
    ),
    "worker_metrics": (
        "instance_id string, project string, zone string, uptime double, interval_start_time timestamp, "
        "interval_end_time timestamp, submission_date date"
    ),
    "cost_usage": (
        "subscription string, cost_type string, usage_date date, service string, resource_id string, "
        "tags map<string,string>, cost double, currency string, exported_at timestamp"
    ),
    "push_index": "push_date date, push_time string, index_name string, task_id string",
    "client_days": (
        "client_id string, submission_date date, os string, os_version string, distribution_id string, "
        "normalized_channel string, app_version string, sample_id int, architecture string, "
        "build_number int, ubr int"
    ),
    "build_groups": "min_build int, max_build int, build_group string",
    "source_files": "revision string, path string, content string",
    "saved_documents": "document_id string, kind string, subject string, fetched_at timestamp, content string",
}

# Columns whose equal values mark rows as exact copies of each other. A projection
# that keeps them can be de-duplicated instead of the whole row.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "ci_tasks": ("task_id",),
    "task_runs": ("task_id", "run_id"),
    "run_costs": ("task_id", "run_id"),
    "task_defs": ("taskId",),
    "worker_metrics": ("instance_id", "interval_start_time"),
    "client_days": ("client_id", "submission_date"),
    "source_files": ("revision", "path"),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def _type_ok(actual: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        fields = {f.name: f.dataType for f in actual.fields}
        return all(f.name in fields and _type_ok(fields[f.name], f.dataType) for f in expected.fields)
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _type_ok(actual.elementType, expected.elementType)
    if isinstance(expected, T.MapType):
        return (isinstance(actual, T.MapType) and _type_ok(actual.keyType, expected.keyType)
                and _type_ok(actual.valueType, expected.valueType))
    if isinstance(expected, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return type(actual) is type(expected)


def validate(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the expected schema of table ``name``.

    Raises ``ValueError`` naming every missing or mistyped column. Returns the
    expected columns in schema order (extra columns are dropped).
    """
    expected = schema_of(name)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _type_ok(actual[field.name], field.dataType):
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` and check its schema."""
    use_utc(spark)
    return validate(spark.read.parquet(table_path(base_dir, name)), name)


def scan_partitioned(spark: SparkSession, base_dir: str, name: str, start, end,
                     date_column: str = "submission_date") -> DataFrame:
    """Rows of a date-partitioned fact table with ``date_column`` in ``[start, end]``.

    The filter is on the partition column, so only those dates are read.
    """
    import datetime as dt

    lo, hi = (d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)[:10]) for d in (start, end))
    df = load(spark, base_dir, name)
    return df.where(df[date_column].between(lo, hi))


# Tables promised to hold no repeated rows.
UNIQUE_TABLES = ("task_defs", "build_groups", "source_files")


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of table ``name`` (or of a projection of it).

    Callers project to the columns they need first (keeping the copy key of
    ``COPY_KEYS``); a distinct over those columns is then a hash aggregation
    with map-side combining, instead of a sort-based keep-first aggregation
    over wide string and struct columns. Tables promised to hold no repeats
    are returned as they are. Map columns cannot be grouped, so a frame with
    one keeps the first map of each otherwise-equal row.
    """
    if name in UNIQUE_TABLES:
        return df
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if maps:
        return df.dropDuplicates([c for c in df.columns if c not in maps])
    return df.distinct()


def load_distinct(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return distinct_rows(load(spark, base_dir, name), name)
