"""Prepaid-hours breakage on Spark.

Students buy packs of lesson hours; each payment opens a billing cycle that
lasts until the student's next payment (or 28 days when none follows).  Hours
not booked inside the cycle expire: that value is *breakage*.  This package
derives cycles from raw payments, attributes lessons to them by time, measures
actual breakage for closed cycles, estimates it for open ones, publishes a
payment-grain revenue mart, backtests the estimation strategies and runs the
data checks -- all as lazy DataFrame plans.

Layout:

* ``sources``   -- declared schemas, raw readers, CSV export parsing, table sinks
* ``functions`` -- small Column builders shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of raw tables
* ``streaming`` -- incremental and Structured Streaming maintenance
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
