"""A temporary copy of the raw zone for applying and inspecting deletions."""

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, sha2, when

from shoptrail.functions.instants import date_parts
from shoptrail.functions.object_keys import parse_partition_date, build_partition_path
from shoptrail.sources.filesystem import Folder
from shoptrail.sources.scratch import create_scratch_folder


class WorkingCopy:
    """Raw objects stored as files in a new scratch directory, written and deleted by the executors.

    Each file is stored in its key's date partition and named by the key's SHA-256 hash, so no key
    can cause path traversal or resolve to a path that this class did not generate.
    """

    def __init__(self, raw_objects: DataFrame):
        self.path = create_scratch_folder(raw_objects.sparkSession, "raw-copy")
        self._folder = Folder(raw_objects.sparkSession, self.path)
        filesystem, root = self._folder.for_tasks()

        def write_file(folder: str, name: str, file_bytes: bytes) -> None:
            filesystem.create_dir(f"{root}/{folder}")
            with filesystem.open_output_stream(
                f"{root}/{folder}/{name}", compression=None
            ) as file:
                file.write(file_bytes)

        _for_each_row(_resolve_file_locations(raw_objects, "file_bytes"), write_file)

    def remove(self, keys: DataFrame) -> None:
        """Delete the files for these keys, then any day, month and year directories left empty."""
        filesystem, root = self._folder.for_tasks()

        def delete_file(folder: str, name: str) -> None:
            # A previous attempt of this task may already have deleted the file.
            if filesystem.get_file_info(f"{root}/{folder}/{name}").is_file:
                filesystem.delete_file(f"{root}/{folder}/{name}")

        files = _resolve_file_locations(keys)
        _for_each_row(files, delete_file)
        folders = {folder for (folder,) in files.select("folder").distinct().collect()}
        while empty_folders := [
            folder for folder in folders if folder and not self._folder.files(folder)
        ]:
            for folder in empty_folders:
                self._folder.remove_own(folder)
            folders = set(map(posixpath.dirname, empty_folders))


def _resolve_file_locations(objects: DataFrame, *passthrough_columns: str) -> DataFrame:
    key = col("object_key")
    file_name = concat(sha2(key, 256), when(key.endswith(".gz"), ".gz").otherwise(""))
    dated_objects = objects.withColumn("date", parse_partition_date(key)).withColumns(
        date_parts(col("date"))
    )
    folder = when(col("date").isNull(), "undated").otherwise(build_partition_path())
    return dated_objects.select(
        folder.alias("folder"), file_name.alias("name"), *passthrough_columns
    )


def _for_each_row(df: DataFrame, row_fn: Callable[..., None]) -> None:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row_fn(**row)
            yield pa.record_batch({"rows": [len(batch)]})

    df.mapInArrow(process_batches, "rows long").write.format("noop").mode(
        "append"
    ).save()
