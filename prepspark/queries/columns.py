"""Column groups and schemas for the input tables of the predefined jobs."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

# Measurement columns of air_readings; the last one is the regression target.
MEASURES = [
    "temp_avg",
    "temp_max",
    "temp_min",
    "pressure",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_max",
    "rain",
    "ozone",
    "pm25",
]
# Feature columns of inspections.
GAUGES = [f"m{number:02d}" for number in range(1, 33)]
# Array lengths of spectra.bands and embeddings.embedding.
NUM_BANDS = 256
EMBEDDING_DIMENSIONS = 64
# Schema of a manifest CSV file.
MANIFEST_SCHEMA = (
    StructType()
    .add("passenger_id", LongType())
    .add("survived", LongType())
    .add("travel_class", LongType())
    .add("full_name", StringType())
    .add("sex", StringType())
    .add("age", DoubleType())
    .add("siblings", LongType())
    .add("parents", LongType())
    .add("ticket", StringType())
    .add("fare", DoubleType())
    .add("cabin", StringType())
    .add("port", StringType())
)
