"""Concatenate Spark's ordered part files into a single file of any size. No data passes through the driver.

- File systems that support `concat`, such as HDFS, only relink blocks.
- On a mounted file system, tasks copy the parts to their offsets in the output file in parallel.
- Other storage accepts a file only as a single stream, written by one executor. Keep large outputs as parts there.
"""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from wordcast.sources.files import ManagedFolder

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.txt")
_LOCAL_FS_SCHEME = "file:"
_COPY_BUFFER_BYTES = 1 << 20
_MAX_CONCURRENT_STREAMS = 64


def concat_part_files(
    spark: SparkSession, staging_dir: ManagedFolder, targets: Mapping[str, str]
) -> None:
    """Concatenate each staged directory's text part files, in task order, into its new target file."""
    parts_by_output = {
        f"{staging_dir.absolute(folder)}/whole": _parts(
            staging_dir, staging_dir.absolute(folder)
        )
        for folder in targets
    }
    multipart_outputs = {
        output_path: part_sizes
        for output_path, part_sizes in parts_by_output.items()
        if len(part_sizes) > 1
    }
    for output_path in parts_by_output.keys() - multipart_outputs.keys():
        if parts_by_output[output_path]:
            staging_dir.move(*parts_by_output[output_path], output_path)
        else:
            staging_dir.create_note(output_path, "")

    if staging_dir.can_concat(staging_dir.path):
        for output_path, part_sizes in multipart_outputs.items():
            staging_dir.concat(list(part_sizes), output_path)
    elif staging_dir.absolute(staging_dir.path).startswith(_LOCAL_FS_SCHEME):
        _copy_in_place(spark, multipart_outputs)
    else:
        with ThreadPoolExecutor(_MAX_CONCURRENT_STREAMS) as pool:
            list(
                pool.map(
                    lambda output_path: _stream(
                        spark,
                        staging_dir,
                        list(multipart_outputs[output_path]),
                        output_path,
                    ),
                    multipart_outputs,
                )
            )
    for output_path, target in zip(parts_by_output, targets.values()):
        staging_dir.move(output_path, target)


def _parts(staging_dir: ManagedFolder, folder: str) -> dict[str, int]:
    """Return the sizes of the non-empty part files, keyed by path and ordered by task and file number."""
    sizes = staging_dir.sizes(folder)
    matches = sorted(
        filter(None, map(_PART_FILE_PATTERN.fullmatch, sizes)),
        key=lambda match: (int(match[1]), int(match[2])),
    )
    return {
        f"{folder}/{match[0]}": sizes[match[0]] for match in matches if sizes[match[0]]
    }


def _copy_in_place(
    spark: SparkSession, parts_by_output: Mapping[str, Mapping[str, int]]
) -> None:
    copy_specs = [
        {
            "part": part_path.removeprefix(_LOCAL_FS_SCHEME),
            "whole": output_path.removeprefix(_LOCAL_FS_SCHEME),
            "offset": offset,
            "size": size,
        }
        for output_path, part_sizes in parts_by_output.items()
        for (part_path, size), offset in zip(
            part_sizes.items(), accumulate(part_sizes.values(), initial=0)
        )
    ]
    if copy_specs:
        copy_specs_df = spark.createDataFrame(pa.Table.from_pylist(copy_specs))
        copy_specs_df.mapInArrow(_copy_parts, copy_specs_df.schema).write.format(
            "noop"
        ).mode("append").save()


def _copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each part file to its offset in the output. Idempotent: a retried task rewrites the same bytes."""
    for batch in batches:
        for part_path, output_path, offset, size in zip(*batch.to_pydict().values()):
            with open(part_path, "rb") as source, open(
                os.open(output_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as sink:
                sink.seek(offset)
                # Without a lock, a network file system may write back whole pages and overwrite the adjacent part.
                os.lockf(sink.fileno(), os.F_LOCK, size)
                shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)
        yield batch


def _stream(
    spark: SparkSession,
    staging_dir: ManagedFolder,
    part_paths: list[str],
    output_path: str,
) -> None:
    """Concatenate part files in a single task. Uses `textFile`, which preserves file order unlike a DataFrame scan."""
    spark.sparkContext._jsc.textFile(",".join(part_paths)).coalesce(1).saveAsTextFile(
        f"{output_path}-stream"
    )
    staging_dir.move(f"{output_path}-stream/part-00000", output_path)
