"""Reader for workbooks exported as one CSV file per sheet, named `<workbook_id>_<sheet>.csv`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, posexplode, regexp_extract

from tallyhouse.sources.csv_files import file_name
from tallyhouse.sources.csv_grammar import split_fields, split_records
from tallyhouse.sources.tables import read_parquet

_FILE_NAME_PATTERN = r"(?s)\A(-?[0-9]+)_(.*)\.csv\z"


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sheet row under `folder` as `workbook_id`, `sheet`, a 1-based `row_no` and `cells`.

    Cells are addressed by position, so blank rows must be preserved and rows may vary in length. Spark's CSV
    source supports neither, and sheets are small, so each is read whole and parsed here. Archives with very
    many or very long sheets are better stored as a table of these rows, at a path ending in `.parquet`.
    """
    if folder.endswith(".parquet"):
        return read_parquet(spark, folder, "report_sheets")
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    decoded_name = file_name("_metadata.file_name")
    sheets_df = files_df.select(
        regexp_extract(decoded_name, _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("workbook_id"),
        regexp_extract(decoded_name, _FILE_NAME_PATTERN, 2).alias("sheet"),
        ltrim(col("content").cast("string"), lit("\ufeff")).alias("text"),
    ).dropna(subset=["workbook_id"])
    records_df = sheets_df.select(
        "workbook_id",
        "sheet",
        posexplode(split_records(col("text"))).alias("place", "record"),
    )
    cells = split_fields(col("record"))
    return records_df.select(
        "workbook_id", "sheet", (col("place") + 1).alias("row_no"), cells.alias("cells")
    )
