"""keyfold: keyed event-stream analytics as composable Spark DataFrame jobs.

The package turns the classic keyed-stream building blocks -- word counts,
running sums, tumbling windows, windows fired by a data condition,
punctuated watermarks, per-record feedback loops and scoring against a
changing parameter -- into plain ``DataFrame -> DataFrame`` functions that run
on Spark SQL in batch and on Structured Streaming.

Layout:

* ``keyfold.sources``   -- declared table schemas, readers and generators.
* ``keyfold.functions`` -- column expressions (tokens, parity, windows, hashing)
  and the caller-supplied function surface.
* ``keyfold.operators`` -- skew-safe operators built from DataFrame primitives.
* ``keyfold.streaming`` -- Structured Streaming forms of the operators.
* ``keyfold.plans``     -- the named jobs: each takes ``(spark, data_dir)``
  and returns a DataFrame over the tables found in ``data_dir``.
"""

__version__ = "0.1.0"
