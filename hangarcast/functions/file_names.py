"""What the name of a flight file says, as in `240603-F00000012345-QA-BCD.csv`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, lit, replace, right, url_decode

EXTENSION = ".csv"
FLIGHT_ID_LENGTH = 30
REGISTRATION_LENGTH = 6
REGISTRATION_PATTERN = r"\A[A-Z]{2}-[A-Z]{3}\z"


def source_file_name() -> Column:
    """Return the row's source file name, reversing the URL encoding that Spark applies."""
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded_name)


def is_sensor_file(file_name: Column) -> Column:
    return file_name.endswith(EXTENSION)


def flight_id(file_name: Column) -> Column:
    """Extract the flight id: the fixed-length suffix of a file name or path, including the extension."""
    return right(file_name, lit(FLIGHT_ID_LENGTH))


def aircraft_id(file_name: Column) -> Column:
    """Extract the registration from the end of the file stem, without validation. A short stem is returned whole."""
    stem = left(file_name, length(file_name) - len(EXTENSION))
    return right(stem, lit(REGISTRATION_LENGTH))


def is_registration(aircraft: Column) -> Column:
    return aircraft.rlike(REGISTRATION_PATTERN)
