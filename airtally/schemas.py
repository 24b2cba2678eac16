"""Explicit schemas for the input data.

Every event and program field is a string. Devices send malformed values, so fields are parsed
where they are used, never on read.
"""

from pyspark.sql.types import DateType, StringType, StructField, StructType

EVENT_COLUMNS = (
    "mac",
    "eventdate",
    "eventtime",
    "chname",
    "program_id",
    "geo_location",
    "code",
    "sat",
    "ts",
    "indextime",
)
PROGRAM_COLUMNS = ("program_id", "program_name", "genre")

EVENT_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_COLUMNS])
PROGRAM_SCHEMA = StructType(
    [StructField(name, StringType()) for name in PROGRAM_COLUMNS]
)
LANDED_FILE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_date", DateType()),
        StructField("body", StringType()),
    ]
)
