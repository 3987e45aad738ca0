"""skylark: batch and streaming analytics on Spark for text, sensor and game telemetry.

The package is organised by layer:

* ``functions`` -- column expressions (tokenising, payload parsing, hashing).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (TF-IDF, window
  features, sessionisation, metrics, rankings, ...).
* ``sources`` -- declared schemas, table readers, file-backed topics and sinks.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks.
* ``plans`` -- end-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
