"""Configurable sources and sinks that decouple jobs from the underlying connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Endpoint:
    """A Spark source or sink, defined by its format, path (if file-based) and options."""

    format: str
    path: str | None = None
    # Options may contain credentials, so exclude them from repr to keep them out of logs.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the current contents of the source as a batch DataFrame."""
        return spark.read.load(
            self.path, self.format, self._declared(schema), **self.options
        )

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return spark.readStream.load(
            self.path, self.format, self._declared(schema), **self.options
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the sink."""
        df.write.save(self.path, self.format, "append", **self.options)

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``stream_df`` to the sink."""
        writer = stream_df.writeStream.format(self.format).options(**self.options)
        return writer.option("path", self.path) if self.path else writer

    def _declared(self, schema: StructType) -> StructType | None:
        """Return ``schema`` for file sources, to avoid schema inference.

        Connectors without a path provide their own fixed schema, so return None for them.
        """
        return schema if self.path else None


def event_file_source(
    path: str, file_format: str = "parquet", **options: str
) -> Endpoint:
    """Return a source for all event files under ``path``, with any extra reader ``options``.

    Malformed records fail the read. Spark would otherwise parse them as all-null rows, which
    cannot be ordered among the other events.
    """
    defaults = {"recursiveFileLookup": "true", "mode": "FAILFAST"}
    return Endpoint(file_format, path, defaults | options)
