"""Readers for files that upstream systems write to a landing folder or its subfolders. Files are left in place."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_csv,
    lit,
    parse_url,
    regexp_replace,
    replace,
    struct,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, DecimalType, StructType

from tillhouse.functions.times import as_utc
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.schemas import (
    LONG,
    STAGE_RECORD_SCHEMA,
    STAGED_FIELDS_SCHEMA,
    schema,
    text_fields,
)
from tillhouse.session import open_with_settings, scoped_settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_library
from tillhouse.sources.topic import RECURSIVE_LOOKUP_OPTIONS, read_file_stream

# Identifies a file delivery by its relative path and modification time.
DELIVERY_KEY = ["file_name", "landed_at"]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark's default open cost is 4 MB per file, which launches a task for every 32 small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

_FILE_RECORD_SCHEMA = schema(
    {**text_fields("uri"), "file_row": LONG, **text_fields(*STAGED_FIELDS_SCHEMA.names)}
)
_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, UnicodeError)

# Approximate number of decoded bytes a task buffers before emitting them.
_HELD_BYTES = 8 << 20

# The name and Arrow type of each staged field present in a file.
FileSchema = tuple[tuple[str, pa.DataType], ...]

# Holds the raw line if it has too few or too many fields.
CORRUPT_RECORD_COLUMN = "_misshapen"
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def _relative_file_path(folder: Folder, uri: str = "_metadata.file_path") -> Column:
    """Return the file path relative to `folder`, so same-named files in different subfolders remain distinct."""
    path = url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
    return regexp_replace(path, rf"\A(/[^/]*){{0,{folder.depth()}}}/", "").alias(
        "file_name"
    )


def _delivery_key_columns(folder: Folder) -> list[Column]:
    return [
        _relative_file_path(folder),
        as_utc(col("_metadata.file_modification_time")).alias("landed_at"),
    ]


def _select_file_metadata(files_df: DataFrame, folder: Folder) -> DataFrame:
    return files_df.select(
        *_delivery_key_columns(folder),
        col("_metadata.file_path").alias("uri"),
        "length",
    )


def _listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap listing parallelism. By default Spark launches one task per file or subfolder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def _read_binary_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    with scoped_settings(spark, _listing_settings(spark)):
        return (
            spark.read.format("binaryFile")
            .options(**RECURSIVE_LOOKUP_OPTIONS)
            .load(paths)
        )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def _find_empty_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Return a row for each zero-byte file. Spark lists these files but produces no rows for them."""
    spark = folder.spark
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    paths_df = listing_df.select("uri", _relative_file_path(folder, "uri"))
    uris = [
        row.uri
        for row in paths_df.join(
            files_df.select(_relative_file_path(folder)), "file_name", "left_anti"
        ).collect()
    ]
    mtimes = [Folder(spark, unquote(uri)).modified_millis() for uri in uris]
    empty_files_df = spark.createDataFrame(
        pa.table(
            {"uri": pa.array(uris, pa.string()), "millis": pa.array(mtimes, pa.int64())}
        )
    )
    landed_at = as_utc(timestamp_millis("millis")).alias("landed_at")
    return empty_files_df.select(
        _relative_file_path(folder, "uri"), landed_at, lit(b"").alias("content")
    )


def read_files(
    spark: SparkSession, path: str, seen: DataFrame | None = None
) -> DataFrame:
    """Read `file_name`, `landed_at` and `content` for all files, even empty ones. Deliveries in `seen` are not opened."""
    folder = Folder(spark, path)
    files_df = (
        spark.read.format("binaryFile").options(**RECURSIVE_LOOKUP_OPTIONS).load(path)
    )
    empty_files_df = _find_empty_files(files_df, folder)
    if seen is not None:
        empty_files_df = empty_files_df.join(seen, DELIVERY_KEY, "left_anti")
        new_paths_df = (
            files_df.select(*_delivery_key_columns(folder), "path")
            .join(seen, DELIVERY_KEY, "left_anti")
            .select("path")
        )
        files_df = spark.read.format("binaryFile").load(
            [_escape_glob(row.path) for row in new_paths_df.collect()]
        )
    return files_df.select(*_delivery_key_columns(folder), "content").union(
        empty_files_df
    )


def _cast_to_string(values: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("us"), safe=False)
    return values if pa.types.is_string(values.type) else values.cast(pa.string())


def _cast_staged_fields(columns: Mapping[str, pa.Array], rows: int) -> list[pa.Array]:
    normalized_columns = {name.lower(): values for name, values in columns.items()}
    return [
        _cast_to_string(normalized_columns.get(name, pa.nulls(rows)))
        for name in STAGED_FIELDS_SCHEMA.names
    ]


def _iter_staged_fields(content: pa.Buffer) -> Iterator[list[pa.Array]]:
    """Yield a Parquet file's staged fields as string arrays, one batch at a time. Missing fields are null."""
    file = pq.ParquetFile(
        content, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )
    for batch in file.iter_batches(use_threads=False):
        yield _cast_staged_fields(
            dict(zip(batch.schema.names, batch.columns)), len(batch)
        )


def _try_decode_staged_fields(content: pa.Buffer) -> Iterable[list[pa.Array]] | None:
    """Decode a file's staged fields, or return None on any corruption. Only files too large to buffer are decoded twice."""
    buffered, decoded_bytes = [], 0
    try:
        for fields in _iter_staged_fields(content):
            decoded_bytes += sum(values.get_total_buffer_size() for values in fields)
            if decoded_bytes <= _HELD_BYTES:
                buffered.append(fields)
    except _CORRUPT_FILE_ERRORS:
        return None
    return buffered if decoded_bytes <= _HELD_BYTES else _iter_staged_fields(content)


def _iter_file_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_record_batch(
        file: pa.StructScalar, row_numbers: pa.Array, fields: list[pa.Array]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.repeat(file["uri"], len(row_numbers)), row_numbers, *fields],
            names=_FILE_RECORD_SCHEMA.names,
        )

    for file in (file for batch in batches for file in batch.to_struct_array()):
        decoded_batches = _try_decode_staged_fields(file["content"].as_buffer())
        start_row = 1
        if decoded_batches is None:
            yield build_record_batch(
                file, pa.nulls(1, pa.int64()), _cast_staged_fields({}, 1)
            )
            continue
        for fields in decoded_batches:
            yield build_record_batch(
                file,
                pa.array(range(start_row, start_row + len(fields[0])), pa.int64()),
                fields,
            )
            start_row += len(fields[0])


def _decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode Parquet files into Arrow batches, combining small ones to reduce Spark's per-batch overhead."""
    buffered, buffered_bytes = [], 0
    for record_batch in _iter_file_records(batches):
        if (
            buffered
            and buffered_bytes + record_batch.get_total_buffer_size() > _HELD_BYTES
        ):
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(record_batch)
        buffered_bytes += record_batch.get_total_buffer_size()
    if buffered:
        yield pa.concat_batches(buffered)


def _read_small_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read files that fit in one split. Each is decoded within a single task, so its schema is not needed up front."""
    files_df = _read_binary_files(spark, [_escape_glob(unquote(uri)) for uri in uris])
    return files_df.selectExpr("_metadata.file_path AS uri", "content").mapInArrow(
        _decode_files, _FILE_RECORD_SCHEMA
    )


def _build_corrupt_file_records(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    null_columns = [
        pa.nulls(len(uris), pa.int64()),
        *_cast_staged_fields({}, len(uris)),
    ]
    return spark.createDataFrame(
        pa.table(
            [pa.array(uris, pa.string()), *null_columns],
            names=_FILE_RECORD_SCHEMA.names,
        )
    )


def _layout(file: Folder) -> FileSchema | None:
    """Read the staged fields' schema from the footer. Return None if it is corrupt or one cannot be cast to string."""
    trailer = file.last_bytes(8)
    if trailer[4:] != b"PAR1":
        return None
    footer = pa.py_buffer(file.last_bytes(int.from_bytes(trailer[:4], "little") + 8))
    try:
        arrow_schema = pq.ParquetFile(
            footer, coerce_int96_timestamp_unit="us"
        ).schema_arrow
        _cast_staged_fields(
            {field.name: pa.nulls(0, field.type) for field in arrow_schema}, 0
        )
    except _CORRUPT_FILE_ERRORS:
        return None
    staged_fields = (
        field
        for field in arrow_schema
        if field.name.lower() in STAGED_FIELDS_SCHEMA.names
    )
    return tuple(
        (field.name, field.type)
        for field in staged_fields
        if not pa.types.is_null(field.type)
    )


def _to_spark_read_type(kind: pa.DataType) -> DataType:
    """Map an Arrow type to a Spark type. Spark has no unsigned integers and reads nanosecond timestamps only as longs."""
    if kind == pa.uint64():
        return DecimalType(20)
    if pa.types.is_unsigned_integer(kind) or (
        pa.types.is_timestamp(kind) and kind.unit == "ns"
    ):
        return LONG
    return from_arrow_type(kind, prefer_timestamp_ntz=True)


def _read_large_files(
    spark: SparkSession, uris: Sequence[str], layout: FileSchema | None
) -> DataFrame:
    """Read same-schema files in splits with Spark's reader. A corrupt file fails the read, so bisect to isolate it."""

    def to_file_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: (
                    batch[name].cast(dtype)
                    if pa.types.is_timestamp(dtype)
                    else batch[name]
                )
                for name, dtype in layout
            }
            yield pa.record_batch(
                [*batch.columns[:2], *_cast_staged_fields(columns, len(batch))],
                names=_FILE_RECORD_SCHEMA.names,
            )

    if layout is None:
        return _build_corrupt_file_records(spark, uris)
    reader = spark.read.schema(
        schema({name: _to_spark_read_type(dtype) for name, dtype in layout})
    ).options(**RECURSIVE_LOOKUP_OPTIONS)
    df = reader.option("parquet.page.verify-checksum.enabled", True).parquet(
        *(_escape_glob(unquote(uri)) for uri in uris)
    )
    numbered_df = df.selectExpr(
        "_metadata.file_path AS uri", "_metadata.row_index + 1 AS file_row", "*"
    )
    try:
        with scoped_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
            return materialize(
                numbered_df.mapInArrow(to_file_records, _FILE_RECORD_SCHEMA)
            )
    except (PySparkException, Py4JJavaError) as error:
        if not re.search(
            r"FAILED_READ_FILE\.(NO_HINT|CANNOT_READ_FILE_FOOTER)|ArrowInvalid",
            str(error),
        ):
            raise
    if len(uris) == 1:
        return _build_corrupt_file_records(spark, uris)
    return _read_large_files(spark, uris[::2], layout).union(
        _read_large_files(spark, uris[1::2], layout)
    )


def stage_records(files_df: DataFrame) -> DataFrame:
    """Read Parquet files, listed by delivery key, `uri` and `length`, as `STAGE_RECORD_SCHEMA` rows.

    Column types may vary by file, either native or string. Files above Spark's split size are split across tasks by
    row group. A file with any corruption produces a single row with a null `file_row`.
    """
    spark = files_df.sparkSession
    ship_library(spark)
    with scoped_settings(spark, SMALL_FILE_SETTINGS):
        listing = files_df.select(*DELIVERY_KEY, "uri", "length").toArrow()
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    small_uris = []
    large_uris_by_schema = defaultdict(list)
    for uri, length in zip(listing["uri"].to_pylist(), listing["length"].to_pylist()):
        (
            small_uris
            if length <= split_bytes
            else large_uris_by_schema[_layout(Folder(spark, unquote(uri)))]
        ).append(uri)
    large_file_dfs = (
        _read_large_files(spark, uris, file_schema)
        for file_schema, uris in large_uris_by_schema.items()
    )
    records_df = reduce(
        DataFrame.union, large_file_dfs, _read_small_files(spark, small_uris)
    )
    metadata_df = spark.createDataFrame(
        listing, files_df.select(listing.column_names).schema
    )
    return records_df.join(broadcast(metadata_df), "uri").select(
        STAGE_RECORD_SCHEMA.names
    )


def read_stage(
    spark: SparkSession, folder: str, seen: DataFrame | None = None
) -> DataFrame:
    """Read a folder with `stage_records`, skipping deliveries in `seen`. Empty files are treated as corrupt."""
    stage_folder = Folder(spark, folder)
    files_df = _read_binary_files(spark, folder)
    metadata_df, empty_files_df = _select_file_metadata(
        files_df, stage_folder
    ), _find_empty_files(files_df, stage_folder).select(DELIVERY_KEY)
    if seen is not None:
        metadata_df, empty_files_df = (
            df.join(seen, DELIVERY_KEY, "left_anti")
            for df in (metadata_df, empty_files_df)
        )
    return stage_records(metadata_df).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def stream_stage(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the metadata of newly landed files for `stage_records`. The folder may be empty initially.

    Spark emits each path only once and skips empty files.
    """

    def stream_file_metadata(session: SparkSession) -> DataFrame:
        return _select_file_metadata(
            read_file_stream(
                session, "binaryFile", folder, BINARY_FILE_SCHEMA, max_files
            ),
            Folder(session, folder),
        )

    return open_with_settings(
        spark, _listing_settings(spark) | SMALL_FILE_SETTINGS, stream_file_metadata
    )


def read_exports(
    spark: SparkSession, folder: str, seen: DataFrame | None = None
) -> DataFrame:
    """Read each JSON file as one `EXPORT_FILE_SCHEMA` row, since a file is only valid as a complete document."""
    return read_files(spark, folder, seen).select(
        *DELIVERY_KEY, col("content").cast("string").alias("file_text")
    )


def _build_csv_schema(declared: StructType) -> StructType:
    return schema(text_fields(*declared.names, CORRUPT_RECORD_COLUMN))


def read_csv_records(
    spark: SparkSession, folder: str, declared: StructType
) -> DataFrame:
    """Read CSV files with a header into `file_name`, the declared fields as strings, and `CORRUPT_RECORD_COLUMN`."""
    reader = spark.read.schema(_build_csv_schema(declared)).options(
        header=True, **CSV_OPTIONS, **RECURSIVE_LOOKUP_OPTIONS
    )
    records_df = reader.csv(folder)
    with_path_df = records_df.select(_relative_file_path(Folder(spark, folder)), "*")
    # Prevent column pruning: the reader only detects a wrong field count when it parses every field.
    unpruned_df = with_column_no_pushdown(
        with_path_df, "_record", struct(*records_df.columns)
    )
    return unpruned_df.select("file_name", "_record.*")


def split_csv_lines(lines_df: DataFrame, declared: StructType) -> DataFrame:
    """Parse already loaded `CSV_LINE_SCHEMA` rows into the same output as `read_csv_records`."""
    record = from_csv(
        "line_text", _build_csv_schema(declared).simpleString(), CSV_OPTIONS
    )
    data_lines_df = lines_df.where("line_no != 1 AND line_text != ''")
    return with_column_no_pushdown(data_lines_df, "_record", record).select(
        "file_name", "_record.*"
    )
