"""Load the allow list of monitored schemas."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.operators.staging import MONITORED, AllowList, flag_monitored
from tablewatch.schemas import ALLOW_LIST_COLUMNS, to_struct_type
from tablewatch.sources.parquet import read_with_schema


def read_allow_list(
    spark: SparkSession, path: str, max_inlined: int = 10_000
) -> AllowList:
    """Read a Parquet table of group_name and schema_name, or a ``.json`` object of schema names by group.

    A list of up to ``max_inlined`` rows is collected into a dictionary for predicate pushdown. A longer one stays a
    DataFrame and is joined. In both cases, schemas with a null group name are included.
    """
    allow_list = (
        _read_json(spark, path)
        if path.endswith(".json")
        else read_with_schema(spark, path, ALLOW_LIST_COLUMNS)
    )
    allow_list = allow_list.filter(F.isnotnull("schema_name"))
    rows = allow_list.take(max_inlined + 1)
    if len(rows) > max_inlined:
        return allow_list
    groups = defaultdict(list)
    for group_name, schema_name in rows:
        groups[group_name].append(schema_name)
    return dict(groups)


def get_added_schemas(spark: SparkSession, old: AllowList, new: AllowList) -> AllowList:
    """Return the schemas that are in ``new`` but not in ``old``."""
    if isinstance(new, DataFrame):
        return flag_monitored(new, old).filter(~F.col(MONITORED)).drop(MONITORED)
    if isinstance(old, DataFrame):
        rows = [(group, name) for group, names in new.items() for name in names]
        return get_added_schemas(
            spark, old, spark.createDataFrame(rows, to_struct_type(ALLOW_LIST_COLUMNS))
        )
    old_schemas = {name for names in old.values() for name in names}
    return {
        group: [name for name in names if name not in old_schemas]
        for group, names in new.items()
    }


def with_schemas(
    allow_list: AllowList, group: str, schema_names: Sequence[str]
) -> AllowList:
    """Return a copy of the allow list with ``schema_names`` added to ``group``."""
    if isinstance(allow_list, DataFrame):
        additions = allow_list.sparkSession.createDataFrame(
            [(group, name) for name in schema_names], to_struct_type(ALLOW_LIST_COLUMNS)
        )
        return allow_list.unionByName(additions)
    return {**allow_list, group: [*allow_list.get(group, ()), *schema_names]}


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    groups = F.from_json("value", "map<string, array<string>>", {"mode": "FAILFAST"})
    schemas_by_group = spark.read.text(path, wholetext=True).select(
        F.explode(groups).alias("group_name", "schemas")
    )
    return schemas_by_group.select(
        "group_name", F.explode("schemas").alias("schema_name")
    )
