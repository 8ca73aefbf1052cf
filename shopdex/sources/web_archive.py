"""The ``warc`` Spark data source, which reads and writes the fetch log as WARC files.

Compressed files are split into byte ranges, one per task. Pushed-down filters on ``fetched_at``
prune whole files by the time range in their names. Filters on ``fetched_at`` and ``host`` also skip
body decoding for non-matching records. Files are opened through Arrow, so a folder may be on a
shared disk, HDFS, S3 or GCS.
"""

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopdex.sources import warc
from shopdex.sources.tables import SCHEMAS

# The file size recommended by the WARC standard.
TARGET_FILE_BYTES = 10**9
SPLIT_BYTES = 32 << 20

# Maximum number of duplicates of one fetch that may be shuffled to a single task.
HOT_KEY_THRESHOLD = 100

_SORT_COLUMNS = ("fetched_at", "fetch_id")
_BATCH_BYTES = 4 << 20
_ARCHIVE_NAME_PATTERN = re.compile(r"fetches-(\d{14})-(\d{14})-[0-9a-f]{32}\.warc\.gz")


def write_web_archive(
    fetches: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Deduplicate fetches and append them to a folder, in files that each cover a time range."""
    _register_data_source(fetches.sparkSession)
    sorted_df = _deduplicate_and_sort(fetches)
    sorted_df.write.format("warc").option("fileBytes", file_bytes).mode("append").save(
        folder
    )


def _deduplicate_and_sort(fetches: DataFrame) -> DataFrame:
    """Return one row per ``fetch_id``, sorted by time.

    ``fetches`` is scanned three times, once without the bodies. Duplicates normally share a
    timestamp, so the shuffle for the sort also co-locates them. An extra shuffle by id is needed
    only if an id has multiple timestamps or enough duplicates to cause skew.
    """
    id_stats_df = fetches.groupBy("fetch_id").agg(
        F.count("*").alias("copies"),
        (F.min("fetched_at") < F.max("fetched_at")).alias("times_differ"),
    )
    if not id_stats_df.where(f"times_differ OR copies > {HOT_KEY_THRESHOLD}").isEmpty():
        return fetches.dropDuplicates(["fetch_id"]).orderBy(*_SORT_COLUMNS)
    return (
        fetches.repartitionByRange(*_SORT_COLUMNS)
        .dropDuplicates(_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )


def read_web_archive(
    spark: SparkSession,
    path: str,
    hosts: Sequence[str] | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read fetches from a file, or from all ``.warc.gz`` and ``.warc`` files under a folder.

    For files from other crawlers, only response records are returned. An uncompressed file is not
    splittable and is read by a single task, because record boundaries can only be distinguished
    from body text by reading from the start.
    """
    _register_data_source(spark)
    fetches = spark.read.format("warc").option("pieceBytes", piece_bytes).load(path)
    # Always apply a filter so each query plans its own scan and does not inherit earlier pruning.
    predicate = F.isnotnull("fetched_at")
    if hosts is not None:
        predicate &= F.col("host").isin(list(hosts))
    if since:
        predicate &= F.col("fetched_at") >= since
    if before:
        predicate &= F.col("fetched_at") < before
    return fetches.where(predicate)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WebArchive)


class WebArchive(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMAS["site_fetches"]

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        split_bytes = int(self.options.get("pieceBytes", SPLIT_BYTES))
        return _WebArchiveReader(
            self.options["path"], to_arrow_schema(schema), split_bytes
        )

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceWriter:
        if overwrite:
            raise ValueError("a web archive is only ever added to")
        return _WebArchiveWriter(
            self.options["path"], int(self.options.get("fileBytes", TARGET_FILE_BYTES))
        )


@dataclass
class _FileSplit(datasource.InputPartition):
    file: str
    start: int
    end: int


@dataclass
class _WebArchiveReader(datasource.DataSourceReader):
    path: str
    schema: pa.Schema
    piece_bytes: int
    hosts: set[str] | None = None
    earliest: datetime = datetime.min.replace(tzinfo=UTC)
    latest: datetime = datetime.max.replace(tzinfo=UTC)

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Use the filters to prune the scan, and return them all for Spark to evaluate exactly."""
        for predicate in filters:
            match predicate:
                case datasource.EqualTo(("host",), host):
                    self._only({host})
                case datasource.In(("host",), hosts):
                    self._only(set(hosts))
                case datasource.GreaterThan(
                    ("fetched_at",), bound
                ) | datasource.GreaterThanOrEqual(("fetched_at",), bound):
                    self.earliest = max(self.earliest, bound.astimezone(UTC))
                case datasource.LessThan(
                    ("fetched_at",), bound
                ) | datasource.LessThanOrEqual(("fetched_at",), bound):
                    self.latest = min(self.latest, bound.astimezone(UTC))
        return filters

    def partitions(self) -> list[_FileSplit]:
        fs, path = _resolve_file_system(self.path)
        path_info, splits = fs.get_file_info(path), []
        if path_info.type == FileType.NotFound:
            raise FileNotFoundError(f"missing input: no web archive at {self.path}")
        selector = FileSelector(path, recursive=True)
        for file in [path_info] if path_info.is_file else fs.get_file_info(selector):
            time_range = _ARCHIVE_NAME_PATTERN.fullmatch(file.base_name)
            if time_range and (
                time_range[1] > _format_timestamp(self.latest)
                or time_range[2] < _format_timestamp(self.earliest)
            ):
                continue
            if file.size and file.base_name.endswith((".warc.gz", ".warc")):
                step = self.piece_bytes if file.extension == "gz" else file.size
                splits += [
                    _FileSplit(file.path, offset, offset + step)
                    for offset in range(0, file.size, step)
                ]
        return splits

    def read(self, partition: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in self._records(partition) if partition else ():
            fetch = warc.record_to_fetch(record)
            if fetch and self._is_wanted(fetch):
                rows.append(warc.with_http_response(fetch, record))
                buffered_bytes += len(record.block) + sum(
                    map(len, record.fields.values())
                )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _only(self, hosts: set[str]) -> None:
        self.hosts = hosts if self.hosts is None else self.hosts & hosts

    def _is_wanted(self, fetch: dict) -> bool:
        host_matches = self.hosts is None or fetch["host"] in self.hosts
        return host_matches and self.earliest <= fetch["fetched_at"] <= self.latest

    def _records(self, split: _FileSplit) -> Iterator[warc.Record]:
        fs, _ = _resolve_file_system(self.path)
        with io.BufferedReader(fs.open_input_file(split.file), _BATCH_BYTES) as file:
            try:
                if split.file.endswith(".gz"):
                    yield from warc.read_records_in_range(file, split.start, split.end)
                else:
                    yield from warc.read_uncompressed_records(file)
            except warc.CorruptArchiveError as error:
                raise warc.CorruptArchiveError(f"{split.file}: {error}") from error


@dataclass
class _CommitMessage(datasource.WriterCommitMessage):
    """Maps each temporary file written by a task to its final path."""

    files: dict[str, str]


@dataclass
class _WebArchiveWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files that readers ignore until commit, so task retries add no duplicates."""

    path: str
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        (fs, folder), files = _resolve_file_system(self.path), {}
        fs.create_dir(folder)
        fetches = (fetch for batch in iterator for fetch in batch.to_pylist())
        for first in fetches:
            file_id = uuid.uuid4().hex
            earliest = first["fetched_at"]
            latest = first["fetched_at"]
            with fs.open_output_stream(
                temp_path := f"{folder}/.{file_id}.open"
            ) as file:
                for fetch in chain([first], fetches):
                    file.write(warc.encode_gzip_record(fetch))
                    fetched_at = fetch["fetched_at"].astimezone(UTC)
                    earliest, latest = min(fetched_at, earliest), max(
                        fetched_at, latest
                    )
                    if file.tell() >= self.file_bytes:
                        break
            files[temp_path] = (
                f"{folder}/fetches-{_format_timestamp(earliest)}-{_format_timestamp(latest)}-{file_id}.warc.gz"
            )
        return _CommitMessage(files)

    def commit(self, messages: list[_CommitMessage]) -> None:
        fs, folder = _resolve_file_system(self.path)
        fs.create_dir(folder)
        for message in messages:
            for temp_path, final_path in message.files.items():
                fs.move(temp_path, final_path)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    has_scheme = re.match("[a-z][a-z0-9]*:/", path)
    uri = re.sub("^s3a:", "s3:", path) if has_scheme else os.path.abspath(path)
    return FileSystem.from_uri(uri.rstrip("/"))


def _format_timestamp(timestamp: datetime) -> str:
    timestamp = timestamp.astimezone(UTC)
    return f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}"
