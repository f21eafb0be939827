"""CSV exports that round-trip without data loss."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starmart.sinks.tables import Table

# RFC 4180 with a header. Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (each is read by a single task), so keep them small.
ROWS_PER_FILE = 1_000_000


class CsvExport(Table):
    """A directory of CSV files with headers, read with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the export and prune the previous one immediately, since external tools read the directory."""
        super().replace(df, tag)
        self.prune()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.to(self.schema)
            .write.format("csv")
            .options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        )

    def _reader(self) -> DataFrameReader:
        # By default a quoted "" is also read as null. With any other nullValue, only unquoted empty fields are.
        null_sentinel = uuid.uuid4().hex
        return self.spark.read.format("csv").options(
            **CSV_OPTIONS,
            multiLine=True,
            nullValue=null_sentinel,
            mode="FAILFAST",
            enforceSchema=False,
        )

    def _stored_schema(self, path: str) -> StructType:
        return self.schema
