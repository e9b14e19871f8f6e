"""Finding the Parquet files of a source, and the layouts they come in.

A source may be one file, several, or folders of files as Spark writes them, and
its files need not agree on column types. What a file holds is taken from its
footer, never from its name.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Files or folders that can be read together, and their columns.
Layout = tuple[list[str], StructType]


def data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Every data file of the files and folders that a path pattern matches; fails if there are none."""
    try:
        found = spark.read.schema("any int").option("recursiveFileLookup", True).parquet(pattern).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = []
    if not found:
        raise FileNotFoundError(f"no data files match {pattern}")
    return sorted(unquote(path) for path in found)


def merged_schema(spark: SparkSession, paths: list[str], base: str) -> StructType | None:
    """The columns of all files together, or None if a column has different types in them.

    Spark reads the footers in parallel, as one job.
    """
    try:
        return spark.read.option("mergeSchema", True).option("basePath", base).parquet(*paths).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def compatible(schema: StructType, other: StructType) -> bool:
    """Whether no column has different types in the two."""
    types = {field.name: field.dataType for field in schema.fields}
    return all(types.get(field.name, field.dataType) == field.dataType for field in other.fields)


def together(groups: list[Layout]) -> list[Layout]:
    """Join groups in which each column has the same type."""
    joined: list[Layout] = []
    for paths, schema in groups:
        for i, (others, known) in enumerate(joined):
            if compatible(known, schema):
                added = [field for field in schema.fields if field.name not in known.names]
                joined[i] = others + paths, StructType([*known.fields, *added])
                break
        else:
            joined.append((paths, schema))
    return joined


def layouts(spark: SparkSession, files: list[str], base: str) -> list[Layout]:
    """Group files so that each column has one type in a group.

    Files that don't fit together are halved until they do. Neighbours by name
    mostly share a layout, so this takes few jobs even for very many files.
    """
    schema = merged_schema(spark, files, base)
    if schema is not None:
        return [(files, schema)]
    middle = len(files) // 2
    return together(layouts(spark, files[:middle], base) + layouts(spark, files[middle:], base))


def read_layouts(spark: SparkSession, pattern: str) -> list[DataFrame]:
    """Read all files and folders that a path pattern matches: one DataFrame for each layout, with its own types.

    Partition columns of folders are kept.
    """
    parent = os.path.dirname(pattern)
    folder = f"/{urlparse(parent).path.strip('/')}/"
    tables: dict[tuple[str, str], dict[str, list[str]]] = {}
    for path in data_files(spark, pattern):
        top, *below = path.split(folder, 1)[-1].split("/")
        base = f"{parent}/{top}" if any("=" in name for name in below) else parent
        # What goes by one name mostly has one layout.
        tables.setdefault((base, top.split(".")[0]), {}).setdefault(f"{parent}/{top}", []).append(path)
    groups: dict[str, list[Layout]] = {}
    for (base, _), entries in tables.items():
        schema = merged_schema(spark, list(entries), base)
        found = [(list(entries), schema)] if schema is not None else layouts(spark, sum(entries.values(), []), base)
        groups[base] = together(groups.get(base, []) + found)
    return [
        spark.read.schema(schema).option("basePath", base).parquet(*paths)
        for base, found in groups.items()
        for paths, schema in found
    ]
