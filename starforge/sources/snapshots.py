"""Delimited snapshots: folders of part files that share one header.

Values round-trip unchanged, with one limitation of the format: an empty string is read back as null.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.errors import UnencodableTextError
from starforge.functions.text import beyond_latin1
from starforge.schemas import Schema, to_ddl
from starforge.sources.delimited import LATIN1, Dialect
from starforge.storage.paths import Folder, literal_glob

# Stores the header shared by all part files. Written last, so it also marks the snapshot as complete.
HEADER_FILE = "_header.json"
# Values may contain line breaks, so files are not splittable and must stay small.
RECORDS_PER_FILE = 1_000_000


def unencodable(df: DataFrame, dialect: Dialect) -> Column:
    """Flag rows containing text that the dialect's encoding cannot represent."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return (
        beyond_latin1(*string_columns)
        if string_columns and dialect.is_latin1
        else F.lit(False)
    )


def write_snapshot(
    df: DataFrame,
    path: str,
    dialect: Dialect = LATIN1,
    skip_encoding_check: bool = False,
) -> None:
    """Overwrite the snapshot at `path`.

    Spark would write `?` for unencodable characters, so they raise an error before anything is
    modified. Set `skip_encoding_check` if the rows have already been validated.
    """
    if not skip_encoding_check and not df.filter(unencodable(df, dialect)).isEmpty():
        raise UnencodableTextError(
            f"some text for {path} is outside {dialect.encoding}"
        )
    writer = df.write.mode("overwrite").options(
        **dialect.csv_options,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    writer.csv(path)
    Folder(df.sparkSession, path).write_line(HEADER_FILE, json.dumps(df.columns))


def scan_snapshot(
    spark: SparkSession,
    path: str,
    schema: Schema,
    dialect: Dialect,
    files: Sequence[str] = (),
) -> DataFrame:
    """Scan a snapshot, or a subset of its `files`, filling missing schema columns with null."""
    header = json.loads(Folder(spark, path).read_line(HEADER_FILE))
    reader = spark.read.schema(
        to_ddl({name: schema.get(name, "string") for name in header})
    ).options(
        **dialect.csv_options,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in header
    }
    return reader.csv(
        [literal_glob(input_path) for input_path in files or [path]]
    ).withColumns(missing_columns)
