"""Export query results as files for BI tools, one directory per result."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from shoptrail.sources.commits import Committer

# Parquet is lossless. CSV includes a header and writes null as \N to distinguish it from an empty string.
RESULT_FORMATS = {
    "parquet": {"compression": "snappy"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


def save_result(
    result: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``path`` with the result and return it as read back from the written files."""
    spark = result.sparkSession
    options = RESULT_FORMATS[file_format]

    def write(staging_path: str) -> int:
        observation = Observation()
        result.observe(observation, count("*").alias("rows")).write.save(
            staging_path, file_format, **options
        )
        return observation.get["rows"]

    Committer(spark, path, depth=0).commit(write, replacing=None)
    return spark.read.load(path, file_format, result.schema, **options)
