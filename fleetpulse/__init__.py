"""fleetpulse: database fleet telemetry analytics on Spark.

Turns cumulative workload counters into restart-aware rates, extracts typed rows
from HTML workload reports, flattens overlapping priced periods into a type-2
history, and produces capacity, backup and retention reports. Every job is a
lazy ``DataFrame -> DataFrame`` function; nothing is collected to the driver.
"""

__version__ = "0.1.0"
