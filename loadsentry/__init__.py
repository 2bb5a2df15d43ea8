"""loadsentry: a PySpark engine that watches data loads.

Every record it reads describes one load of one monitored table (status, row
count, start/end times). The package turns such records into anomalies
(failed loads, z-score, interquartile and isolation-forest outliers), drift
measures between periods, throttled alerts and pipeline metrics.

Layout:
    functions  column expressions for the wire formats and UTC time arithmetic
    sources    table readers, the load-event topic decoder and the sinks
    operators  DataFrame -> DataFrame transformations (detectors, drift, ...)
    plans      ready-made jobs, one per named report, taking (spark, data_dir)
    streaming  Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
