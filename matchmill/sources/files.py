"""Read a landing bucket that stores one JSON file per document.

Spark's built-in reader holds the full listing on the driver, skips empty files and names starting with ``_`` or ``.``,
and cannot open names containing a colon. This module therefore keeps the listing in a DataFrame and distributes it to
the tasks that read the files. Tasks use Arrow file systems, which take credentials from the executor environment.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    substring_index,
    unix_millis,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from matchmill.functions.blob_names import normalize_history_name
from matchmill.functions.clock import from_epoch_millis
from matchmill.sources.folders import HadoopFileSystem
from matchmill.sources.layout import Table
from matchmill.sources.tables import HISTORY_BLOBS, MATCH_BLOBS, PLAYER_BLOBS

# The bucket subdirectory for each document type.
FOLDERS = {
    PLAYER_BLOBS: "players",
    HISTORY_BLOBS: "match-history",
    MATCH_BLOBS: "matches",
}

_FILES_PER_BATCH, _NAMES_PER_BATCH = 256, 10_000
_MAX_FILE_NAME_LENGTH = 255
# Percent-encoding escapes "@", so a digest cannot collide with an encoded name.
_DIGEST = re.compile("@[0-9a-f]{64}")
_NAME_SUFFIX = ".name"


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def encode_document_files(name: str, content: bytes) -> dict[str, bytes]:
    """Return the file names and contents that store an arbitrarily named document in an escaped bucket.

    The name is percent-encoded. If the result is empty or exceeds the file name limit, the document is stored
    as ``@DIGEST`` instead, with its encoded name in the sidecar file ``@DIGEST.name``.
    """
    encoded_name = quote(name, safe="")
    if encoded_name.startswith(("_", ".")):
        encoded_name = f"%{ord(encoded_name[0]):02X}{encoded_name[1:]}"
    if 0 < len(encoded_name) <= _MAX_FILE_NAME_LENGTH:
        return {encoded_name: content}
    digest = f"@{hashlib.sha256(name.encode()).hexdigest()}"
    return {digest + _NAME_SUFFIX: encoded_name.encode(), digest: content}


def _read_file(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return file.read()


def _list_files(file_system: FileSystem, directory: str) -> Iterator[tuple[str, int]]:
    """Yield each file's name and modification time in nanoseconds. Local file system listings are streamed."""
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (
                (entry.name, entry.stat().st_mtime_ns)
                for entry in entries
                if entry.is_file()
            )
    else:
        infos = file_system.get_file_info(FileSelector(directory))
        yield from ((info.base_name, info.mtime_ns) for info in infos if info.is_file)


def _list_documents(uri: str, escaped: bool) -> Iterator[dict]:
    file_system, directory = resolve_file_system(uri)
    for file_name, mtime_ns in _list_files(file_system, directory):
        is_checksum = file_name.startswith(".") and file_name.endswith(".crc")
        is_digest = escaped and _DIGEST.fullmatch(file_name.removesuffix(_NAME_SUFFIX))
        if is_checksum or (is_digest and file_name.endswith(_NAME_SUFFIX)):
            continue
        name = (
            _read_file(file_system, f"{directory}/{file_name}{_NAME_SUFFIX}").decode()
            if is_digest
            else file_name
        )
        yield {
            "file_name": file_name,
            "name": unquote(name) if escaped else name,
            "modified": mtime_ns // 1_000_000,
        }


def _list(uri: str, escaped: bool) -> Iterator[pa.RecordBatch]:
    documents = _list_documents(uri, escaped)
    while chunk := list(islice(documents, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _read_file_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, directory = resolve_file_system(uri)
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            contents = [
                _read_file(file_system, f"{directory}/{name}")
                for name in chunk["file_name"].to_pylist()
            ]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


@dataclass(frozen=True)
class Bucket:
    """A landing bucket at ``location`` with the subdirectories in ``FOLDERS``.

    If ``escaped`` is set, file names follow the encoding of ``encode_document_files``.
    """

    location: str
    escaped: bool = False

    def kinds(self, spark: SparkSession) -> list[Table]:
        """Return the blob tables that have a directory in the bucket."""
        child_names = HadoopFileSystem(spark).children(self.location)
        return [
            table for table, directory in FOLDERS.items() if directory in child_names
        ]

    def read(
        self, reader: DataFrameReader | DataStreamReader, table: Table
    ) -> DataFrame:
        """Read files as table rows using Spark's built-in reader, with their name in the bucket as ``old_name``.

        Pass ``spark.read`` to read all files, or a stream reader to read each new file once. Use ``files`` and
        ``blobs`` to also include empty files and names that Spark does not support.
        """
        encoded_name = substring_index("_metadata.file_path", "/", -1)
        name = _decode_file_name(encoded_name)
        files = (
            reader.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .load(f"{self.location}/{FOLDERS[table]}")
            .filter(~encoded_name.rlike("^[_.]|:"))
        )
        if self.escaped:
            files = files.filter(~name.rlike(f"^{_DIGEST.pattern}"))
            name = _decode_file_name(name)
        metadata_columns = _build_metadata_columns(
            table, name, unix_millis("modificationTime")
        )
        return files.select(
            *metadata_columns, col("content").cast("string").alias("payload")
        )

    def files(self, spark: SparkSession, table: Table) -> DataFrame:
        """List the table's documents: ``blob_name``, ``old_name`` in the bucket, ``landed_at`` and ``file_name``."""
        uri = self._uri(spark, table)
        escaped = self.escaped
        return (
            spark.range(1, numPartitions=1)
            .mapInArrow(
                lambda _: _list(uri, escaped),
                "file_name string, name string, modified long",
            )
            .repartition(spark.sparkContext.defaultParallelism, "file_name")
            .select(
                *_build_metadata_columns(table, col("name"), col("modified")),
                "file_name",
            )
        )

    def blobs(self, table: Table, files: DataFrame) -> DataFrame:
        """Read the given ``files`` as rows of the blob table.

        Files are read whole, because documents are multiline JSON and a history is a top-level array.
        """
        spark = files.sparkSession
        uri = self._uri(spark, table)
        # Set the partition count explicitly to prevent AQE coalescing: names are small, but opening files is expensive.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        files = files.select("blob_name", "landed_at", "file_name").repartition(
            num_partitions, "file_name"
        )
        contents_df = files.mapInArrow(
            lambda batches: _read_file_batches(uri, batches),
            f"{files.schema.toDDL()}, content binary",
        )
        return contents_df.select(
            "blob_name", "landed_at", col("content").cast("string").alias("payload")
        )

    def _uri(self, spark: SparkSession, table: Table) -> str:
        return HadoopFileSystem(spark).uri(f"{self.location}/{FOLDERS[table]}")


def _build_metadata_columns(
    table: Table, name: Column, modified_millis: Column
) -> list[Column]:
    old_name = concat(lit(f"{FOLDERS[table]}/"), name)
    landed_at = from_epoch_millis(modified_millis).alias("landed_at")
    return [
        normalize_history_name(old_name).alias("blob_name"),
        old_name.alias("old_name"),
        landed_at,
    ]


def _decode_file_name(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))
