"""Read inputs from the landing zone, the directory where collectors write fetched data."""

from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from meterbook.operators.frames import empty_frame
from meterbook.schema import LANDED_SCHEMAS
from meterbook.sinks.files import Folder
from meterbook.sources import raw_files

_STRICT_TEXT_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}
# Maps each supported table file suffix to its Spark format and reader options.
_TABLE_FORMATS = {
    ".parquet": ("parquet", {}),
    ".jsonl": ("json", _STRICT_TEXT_OPTIONS),
    ".csv": (
        "csv",
        {**_STRICT_TEXT_OPTIONS, "header": True, "enforceSchema": False, "escape": '"'},
    ),
}
_RAW_FOLDER = ""
# Spark's default minimum file split size per task.
_SPLIT_BYTES = 4 * 2**20
_BROADCAST_BYTES = 4 * 2**20
# A deployment may omit any of these inputs.
_OPTIONAL_INPUTS = ("manual_files", "subscription_plans", "model_prices")


class LandingZone:
    """Reads each input with its declared schema, regardless of storage format.

    An input ``NAME`` is a file or directory called ``NAME.parquet``, ``NAME.jsonl`` or
    ``NAME.csv``, or a directory ``NAME`` of raw files in the layout described in ``raw_files``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def has(self, name: str) -> bool:
        """Return whether the input exists in the landing zone."""
        return self._ending(name) is not None

    def is_small(self, name: str, max_bytes: int | None = None) -> bool:
        """Return whether the input is a single file within ``max_bytes``.

        The default limit is the size needed to split a file across all cores.
        """
        suffix = self._ending(name)
        limit = max_bytes or self._cores * _SPLIT_BYTES
        return suffix is not None and self._folder.is_small_file(name + suffix, limit)

    def read(self, name: str) -> DataFrame:
        """Read all landed data for the input."""
        suffix = self._ending(name)
        if suffix is None and name in _OPTIONAL_INPUTS:
            return empty_frame(self._spark, LANDED_SCHEMAS[name])
        return self._load(self._spark.read, name, suffix)

    def read_tuned(self, name: str) -> DataFrame:
        """Like ``read``, with optimizations for small inputs.

        Payloads are repartitioned across all cores, since even a file too small to split is slow
        to parse. A small price table is broadcast; a larger one falls back to a shuffle join.
        """
        df = self.read(name)
        if name in raw_files.READERS and self.is_small(name):
            return df.repartition(self._cores)
        if name == "model_prices" and self.is_small(name, _BROADCAST_BYTES):
            return df.hint("broadcast")
        return df

    def size(self, name: str) -> int:
        """Return the input's size in bytes, or 0 if it is missing."""
        return self._folder.size(name + self._ending(name)) if self.has(name) else 0

    def is_streamable(self, name: str) -> bool:
        """Return whether the input is a directory in which no row spans multiple files."""
        suffix = self._ending(name)
        if suffix is None or suffix == _RAW_FOLDER and name not in raw_files.STREAMABLE:
            return False
        return self._folder.is_folder(name + suffix)

    def read_stream(
        self, name: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the input directory as a file stream."""
        suffix = self._ending(name)
        if suffix == _RAW_FOLDER and name not in raw_files.STREAMABLE:
            raise ValueError(
                f"one row of {name} spans several raw files; land it as a table"
            )
        # Moved or restored files keep their old modification time but must still be read.
        reader = self._spark.readStream.option("maxFileAge", "36500d")
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return self._load(reader, name, suffix)

    @property
    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self._spark, self.path)

    def _ending(self, name: str) -> str | None:
        suffixes = (
            [*_TABLE_FORMATS, _RAW_FOLDER]
            if name in raw_files.READERS
            else _TABLE_FORMATS
        )
        return next(
            (suffix for suffix in suffixes if self._folder.has(name + suffix)), None
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, name: str, suffix: str | None
    ) -> DataFrame:
        if suffix is None:
            raise FileNotFoundError(f"no {name} has landed in {self.path}")
        path = self._folder / (name + suffix)
        reader = reader.option("recursiveFileLookup", True)
        if suffix == _RAW_FOLDER:
            return raw_files.READERS[name](
                reader.load(path, "binaryFile", raw_files.FILE_SCHEMA)
            )
        file_format, options = _TABLE_FORMATS[suffix]
        return reader.load(path, file_format, LANDED_SCHEMAS[name], **options)
