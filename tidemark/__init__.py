"""tidemark: incremental retail-media reporting on Spark.

The library turns daily ad-delivery feeds (engagement, conversions, product
sales and campaign metadata) into verified reporting tables:

* ``sources``   - declared source tables, readers, sinks and run folders;
* ``functions`` - column-level typing, escaping and time helpers;
* ``operators`` - DataFrame-to-DataFrame building blocks (current versions,
  load windows, upserts, reporting marts, checks, report rendering,
  analytics);
* ``plans``     - whole jobs over a folder of source tables: incremental
  loads, the daily run, backfills, replays, the verification report;
* ``streaming`` - Structured Streaming versions of the feed-cleaning jobs.

Everything is expressed with DataFrame operations so that Catalyst can prune,
push down and plan the shuffles; no Python UDF is used on a hot path.
"""

__version__ = "0.1.0"
