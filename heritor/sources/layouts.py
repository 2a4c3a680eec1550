"""Schema discovery for Parquet datasets, based on the footer of every data file."""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from heritor.operators.measuring import collect_with_limit
from heritor.sources.storage import (
    Folder,
    map_in_parallel,
    read_parquet_fields,
    make_path_qualifier,
)

MAX_PATHS_PER_JOB = 1_000_000


class FileLayout(NamedTuple):
    """A file's schema as a string (``fields``) and the ``partition_keys`` in its path."""

    fields: str
    partition_keys: tuple[str, ...]


def group_by_layout(
    spark: SparkSession, dataset_paths: Sequence[str]
) -> dict[FileLayout | None, list[str]]:
    """Group paths by file layout so that each group can be read in a single scan.

    A dataset with mixed layouts is listed file by file, and datasets without data files are grouped
    under ``None``. Executors read the footers with Arrow. On file systems that only Spark can
    access, the driver reads them in parallel through Spark's Hadoop client.
    """
    qualify_path = make_path_qualifier(spark)
    records = [{"dataset": path, "uri": qualify_path(path)} for path in dataset_paths]
    schema = pa.schema({"dataset": pa.string(), "uri": pa.string()})
    layouts_df = spark.createDataFrame(
        pa.Table.from_pylist(records, schema)
    ).mapInArrow(_inspect_layouts, "dataset string, layouts string")

    def resolve_layouts(row) -> Mapping[str, Sequence]:
        if row.layouts is not None:
            return json.loads(row.layouts)
        files = filter(_is_data_file, Folder(spark, row.dataset).files_below())
        return _get_file_layouts(
            {file: read_parquet_fields(spark, row.dataset + file) for file in files}
        )

    rows = collect_with_limit(
        layouts_df, MAX_PATHS_PER_JOB, "datasets; slice the manifest"
    )
    paths_by_layout: dict[FileLayout | None, list[str]] = {}
    for row, layouts in zip(rows, map_in_parallel(resolve_layouts, rows)):
        for file, (fields, partition_keys) in layouts.items():
            paths_by_layout.setdefault(
                FileLayout(fields, tuple(partition_keys)), []
            ).append(row.dataset + file)
        if not layouts:
            paths_by_layout.setdefault(None, []).append(row.dataset)
    return paths_by_layout


def _inspect_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = pa.array(
            map(_inspect_with_arrow, batch["uri"].to_pylist()), pa.string()
        )
        yield pa.record_batch({"dataset": batch["dataset"], "layouts": layouts})


def _inspect_with_arrow(uri: str) -> str | None:
    """Return a dataset's file layouts as JSON, or ``None`` if Arrow cannot read it."""
    try:
        file_system, root = fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
        files = [""]
        if not file_system.get_file_info(root).is_file:
            entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                entry.path.removeprefix(root) for entry in entries if entry.is_file
            ]
        schemas = {
            f: pq.read_schema(root + f, filesystem=file_system)
            for f in files
            if _is_data_file(f)
        }
    except (OSError, pa.ArrowException):
        return None
    fields_by_file = {
        file: str([*zip(schema.names, map(str, schema.types))])
        for file, schema in schemas.items()
    }
    return json.dumps(_get_file_layouts(fields_by_file))


def _get_file_layouts(fields_by_file: Mapping[str, str]) -> dict[str, FileLayout]:
    """Map each file's relative path to its layout.

    If all files share one layout, return a single entry keyed by the empty path.
    """
    layouts = {
        file: FileLayout(fields, _parse_partition_keys(file))
        for file, fields in fields_by_file.items()
    }
    distinct_layouts = set(layouts.values())
    return {"": distinct_layouts.pop()} if len(distinct_layouts) == 1 else layouts


def _parse_partition_keys(file: str) -> tuple[str, ...]:
    return tuple(
        folder.partition("=")[0] for folder in file.split("/")[:-1] if "=" in folder
    )


def _is_data_file(file: str) -> bool:
    """Return whether Spark reads the file rather than skipping it as a marker or temporary file."""
    return not any(segment.startswith((".", "_")) for segment in file.split("/"))
