"""Extract archived files into an input folder to simulate a delivery from the upstream source."""

from __future__ import annotations

import posixpath
import uuid
from functools import partial

from pyspark.sql import DataFrame

from reelmill.executors import Batches, map_batches
from reelmill.session import new_shared_folder_path
from reelmill.sources import folders
from reelmill.sources.input_files import IN_PROGRESS_SUFFIX, arrow_location


def land_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each row's ``csv_text`` to its relative ``file_path`` and return the input folder.

    ``folder`` defaults to a new folder in shared storage. Executors write each file to a temporary
    path and then rename it, so retried tasks and streaming readers never see a partial file.
    """
    spark = files.sparkSession
    folder = folders.qualify_path(
        spark, folder or new_shared_folder_path(spark, "input")
    )
    folders.create(spark, folder)
    contents_df = files.select("file_path", "csv_text")
    written_df = map_batches(contents_df, partial(_write, folder), "file_path string")
    written_df.write.format("noop").mode("append").save()
    return folder


def _write(folder: str, batches: Batches) -> Batches:
    fs, root = arrow_location(folder)
    for batch in batches:
        for path, text in zip(batch["file_path"].to_pylist(), batch["csv_text"]):
            target_path = posixpath.normpath(posixpath.join(root, path))
            if not target_path.startswith(root + "/"):
                raise ValueError(f"File path {path!r} leads out of the input folder")
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            fs.move(temp_path, target_path)
        yield batch.select(["file_path"])
