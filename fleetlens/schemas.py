"""Fixed schemas of the stored and landed tables.  Never inferred."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

ROBOTS = StructType([
    StructField("robot_id", LongType(), False),
    StructField("name", StringType(), False),
])

TRAJECTORIES = StructType([
    StructField("trajectory_id", LongType(), False),
    StructField("robot_id", LongType(), False),
    StructField("tick", LongType(), False),
    StructField("x_coord", DoubleType(), True),
    StructField("y_coord", DoubleType(), True),
])

TARGET_INTERVALS = StructType([
    StructField("interval_id", LongType(), False),
    StructField("start_time", LongType(), False),
    StructField("end_time", LongType(), False),
    StructField("event_type", StringType(), True),
])

# One row per physical line of a landed CSV file.
CSV_LINES = StructType([
    StructField("path", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

REJECTS = StructType([
    StructField("path", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("raw", StringType(), False),
    StructField("reason", StringType(), False),
])

# Robots added by registry appends, with the landed line each came from.
ROBOT_ADDITIONS = StructType([
    StructField("robot_id", LongType(), False),
    StructField("name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("line_no", LongType(), False),
])

# Samples added from position files as they stream in, with the file and text each came from.
TRACK_ADDITIONS = StructType([
    *TRAJECTORIES.fields,
    StructField("path", StringType(), True),
    StructField("raw", StringType(), True),
])

STORED = {
    "robots": ROBOTS,
    "trajectories": TRAJECTORIES,
    "target_intervals": TARGET_INTERVALS,
}

# Audit tables kept next to the stored tables.
AUDIT = {
    "rejects": REJECTS,
    "robot_rejects": REJECTS,
    "trajectory_rejects": REJECTS,
    "interval_rejects": REJECTS,
}

# Samples of crowded arena runs, kept apart from the fleet's log.
ARENA = {"arena_trajectories": TRAJECTORIES}

LANDED = ("robot_csv_lines", "trajectory_csv_lines", "interval_csv_lines", "redelivery_csv_lines")
