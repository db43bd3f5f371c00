"""Read and write the CSV dialect shared by the source systems and their consumers.

Files are UTF-8 and comma-delimited, with a header row. Fields are quoted only when needed, and embedded quotes are
doubled. Empty fields are null, and whitespace is preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if

from mixlake.sources.files import FileSystemClient, escape_glob

# Marker files stored next to the part files: one signals a completed write, the other multiline quoted fields.
SUCCESS_MARKER = "_SUCCESS"
LINE_BREAKS_MARKER = "_LINE_BREAKS"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with ``df``: one part file per task, each with a header, plus marker files."""
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    timestamp_casts = {
        name: df[name].cast("string")
        for name, sql_type in df.dtypes
        if sql_type == "timestamp_ntz"
    }
    concatenated_text = concat_ws(
        "", *(name for name, sql_type in df.dtypes if sql_type == "string")
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(
            concatenated_text.contains("\n") | concatenated_text.contains("\r")
        ).alias("line_breaks"),
    )
    writer = observed_df.withColumns(timestamp_casts).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**_CSV_OPTIONS, lineSep="\n").csv(path, mode="overwrite")
    fs = FileSystemClient(df.sparkSession, path)
    if observation.get["line_breaks"]:
        fs.write_note(f"{path}/{LINE_BREAKS_MARKER}")
    fs.write_note(f"{path}/{SUCCESS_MARKER}")


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    num_fields: int,
    multiline: bool = False,
    capture_malformed: bool = False,
) -> DataFrame:
    """Read the first ``num_fields`` fields of each record as string columns named ``_c0``, ``_c1`` and so on.

    With ``multiline``, quoted fields may span lines, but each file must then be read by a single task.
    With ``capture_malformed``, ``_ragged`` holds the raw line of any record that has too many or too few fields.
    """
    columns = [f"_c{position} string" for position in range(num_fields)]
    reader = spark.read.options(**_CSV_OPTIONS)
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    if capture_malformed:
        # Disable column pruning, which would prevent the parser from detecting extra fields.
        reader = reader.options(
            columnNameOfCorruptRecord="_ragged", columnPruning=False
        )
        columns.append("_ragged string")
    return reader.schema(", ".join(columns)).csv([escape_glob(path) for path in paths])
