"""roadflow: road-traffic analytics on Apache Spark.

Turns platoon trajectory logs into position messages, keeps watermarked per-link
statistics with Structured Streaming, stores raw and aggregated data, and answers
time-range, network, link and origin-destination questions.  Every job is a
DataFrame plan built from Spark's own operators.
"""

__version__ = "0.1.0"
