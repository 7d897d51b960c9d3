"""fleetlens: Spark analytics for continuous-integration fleets.

The package turns raw CI warehouse tables (tasks, runs, run costs, task
definitions, worker billing and metrics), cloud billing exports, a push index,
client telemetry and source checkouts into report DataFrames.

Layout:

* ``sources``    -- table loaders with schema checks, readers and writers.
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- ``DataFrame -> DataFrame`` analyses.
* ``plans``      -- runnable jobs ``job(spark, base_dir, **params)`` that load
                    the tables, call operators and return a DataFrame.
* ``streaming``  -- Structured Streaming forms of the continuous reports.
"""

__version__ = "0.1.0"
