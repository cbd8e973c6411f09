"""Table schemas, sentinels and the pipeline's fixed constants."""

from pyspark.sql import types as T

# Link values in the trajectory log that mark a platoon waiting at its origin or a finished trip.
WAITING = "waiting_at_origin_node"
TRIP_END = "trip_end"
SENTINELS = (WAITING, TRIP_END)

# Log seconds between two replay ticks.
STEP_SECONDS = 5
# Length every link is taken to have by the 500 m-per-link route distance.
LINK_LENGTH = 500.0
# Event-time lateness the streaming statistics accept.
WATERMARK_DELAY = "10 seconds"
# Horizon of the demand report, in seconds, and the fixed signal time it carries.
DEMAND_HORIZON = 3600
SIGNAL_TIME = 20

# Day-first time text carried by position messages.
MESSAGE_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

LOG = T.StructType([
    T.StructField("name", T.LongType()),
    T.StructField("dn", T.IntegerType()),
    T.StructField("orig", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("link", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
])
LOG_COLUMNS = [f.name for f in LOG.fields]

# Position record as JSON on the wire; time is day-first text.
POSITION_JSON = T.StructType([
    T.StructField("name", T.LongType()),
    T.StructField("dn", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("spacing", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])

POSITION = T.StructType([
    f if f.name != "time" else T.StructField("time", T.TimestampType()) for f in POSITION_JSON.fields
])
POSITION_COLUMNS = [f.name for f in POSITION.fields]

STORED_POSITION = T.StructType([T.StructField("_id", T.StringType())] + list(POSITION.fields))
STORED_POSITION_COLUMNS = [f.name for f in STORED_POSITION.fields]

LINK_STATS = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("vcount", T.LongType()),
    T.StructField("vspeed", T.DoubleType()),
])
LINK_STATS_COLUMNS = [f.name for f in LINK_STATS.fields]

STORED_LINK_STATS = T.StructType([T.StructField("_id", T.StringType())] + list(LINK_STATS.fields))

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ROAD_LINKS = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("start_node", T.StringType()),
    T.StructField("end_node", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("free_flow_speed", T.DoubleType()),
    T.StructField("number_of_lanes", T.IntegerType()),
    T.StructField("jam_density", T.DoubleType()),
    T.StructField("signal_group", T.IntegerType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
])
