"""tidelog: change data capture on Spark.

Turns table snapshots and row changes into JSON change envelopes, relays them
through restartable Structured Streaming jobs exactly once, and parses the
change topic back into simplified events, typed row images and current tables.
Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the same code serves batch and streams.
"""

__version__ = "0.1.0"
