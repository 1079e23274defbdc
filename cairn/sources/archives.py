"""Ingest of zipped CSV archives from a folder tree.

Archives are listed with the ``binaryFile`` source (recursive, ``*.zip`` only)
selecting only path and length, so Spark does not load their bytes; each archive
is one row and archives are spread over tasks. A zip archive cannot be split, so
one archive is the unit of parallelism. Inside a task, ``mapInArrow`` opens each
archive as a seekable stream through ``pyarrow.fs`` (local, HDFS or object
stores), checks every member's CRC first - so a corrupt archive contributes no
rows at all - then reads every member whose name contains ``.csv`` with the header
row naming the columns, parsing whole blocks of text at a time. Memory use is
bounded by the block size, not the archive size. Unreadable archives become
reject rows instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import itertools
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import StepTables

#: Rows or bytes of CSV text that a task parses at a time.
CHUNK_ROWS = 50_000
BLOCK_BYTES = 4 << 20
#: What reading a damaged, encrypted or unusually compressed archive can raise.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, csv.Error, RuntimeError,
              NotImplementedError, ValueError, OSError, EOFError)


def snake_case(name: str) -> str:
    """'FlightDate' -> 'flight_date', 'ArrDelay' -> 'arr_delay', 'Origin' -> 'origin'."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def _positions(zf: zipfile.ZipFile, member: str, columns: Sequence[str]) -> tuple[int, list[int]] | None:
    """The number of fields in the header row of a member and the places of `columns` there; None for an empty member."""
    with zf.open(member) as fh:
        header = next(csv.reader(io.TextIOWrapper(fh, encoding="utf-8", newline="")), None)
    return None if header is None else (len(header), [header.index(c) for c in columns])


def _chunks(zf: zipfile.ZipFile, member: str, width: int, idx: Sequence[int]) -> Iterator[list[pa.Array]]:
    """The fields at `idx` of the member's rows as text, in chunks.

    Arrow parses whole blocks. From a block that it refuses, such as one with a row of fewer or more fields than the
    header, rows are read one by one: missing fields are NULL and surplus ones are ignored.
    """
    done = 0
    names = [str(i) for i in range(width)]
    with zf.open(member) as fh:
        try:
            reader = pa_csv.open_csv(
                fh, pa_csv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES, column_names=names, skip_rows_after_names=1),
                pa_csv.ParseOptions(newlines_in_values=True),
                pa_csv.ConvertOptions(column_types={n: pa.string() for n in names}, include_columns=[names[i] for i in idx]))
            with reader:
                for block in reader:
                    done += block.num_rows
                    yield block.columns
            return
        except pa.ArrowInvalid:
            pass
    with zf.open(member) as fh:
        records = (r for r in csv.reader(io.TextIOWrapper(fh, encoding="utf-8", newline="")) if r)
        records = itertools.islice(records, 1 + done, None)
        while rows := list(itertools.islice(records, CHUNK_ROWS)):
            yield [pa.array([r[i] if i < len(r) else None for r in rows], pa.string()) for i in idx]


def _reader(columns: Sequence[str]):
    out_cols = [snake_case(c) for c in columns]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)

        def frame(data, status, path, member, error):
            n = len(data[0]) if data else 1
            text = lambda value: pa.repeat(pa.scalar(value, pa.string()), n)
            return pa.RecordBatch.from_arrays([text(status), text(path), text(member), text(error), *(data or [text(None)] * len(out_cols))],
                                              ["status", "archive", "member", "error", *out_cols])

        for batch in batches:
            for path in batch.column("path").to_pylist():
                raw = _open(path)  # a store that cannot be reached fails the job
                try:
                    with raw, zipfile.ZipFile(raw) as zf:
                        bad = zf.testzip()
                        if bad is not None:
                            raise zipfile.BadZipFile(f"corrupt member {bad}")
                        for member in zf.namelist():
                            found = _positions(zf, member, columns) if ".csv" in member else None
                            if found is not None:
                                for data in _chunks(zf, member, *found):
                                    yield frame(data, "row", path, member, None)
                except UNREADABLE as exc:
                    yield frame([], "reject", path, None, f"{type(exc).__name__}: {exc}")

    return read, out_cols


def _open(path: str):
    """A seekable binary stream of ``path`` (a URI as Spark lists it)."""
    from pyarrow import fs as pafs

    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return pafs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    filesystem, inner = pafs.FileSystem.from_uri(f"{scheme}:{quote(rest)}")
    return filesystem.open_input_file(inner)


def read_archives(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """(status, archive, member, error, <columns...>): rows of all archives plus one row per reject."""
    read, out_cols = _reader(columns)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .select("path")
    )
    schema = "status string, archive string, member string, error string, " + ", ".join(f"{c} string" for c in out_cols)
    return files.mapInArrow(read, schema)


def ingest_archives(spark: SparkSession, root: str, columns: Sequence[str], output: str) -> tuple[DataFrame, DataFrame]:
    """Write the archive rows to ``output``/rows and the unreadable archives to ``output``/rejects.

    The archives are read once, into a table that is removed at the end. An archive that turns out to
    be unreadable only after some of its rows were read is among the rejects and has no rows.
    """
    steps = StepTables(spark, "archives")
    staged = steps.keep(read_archives(spark, root, columns))
    rejects = staged.where(F.col("status") == "reject").select("archive", "error")
    rejects.write.mode("errorifexists").parquet(f"{output}/rejects")
    rejects = spark.read.parquet(f"{output}/rejects")
    rows = staged.where(F.col("status") == "row").join(rejects, "archive", "left_anti")
    rows.select(*[snake_case(c) for c in columns]).write.mode("errorifexists").parquet(f"{output}/rows")
    steps.drop(staged)
    return spark.read.parquet(f"{output}/rows"), rejects
