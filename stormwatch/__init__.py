"""Spark jobs that measure how rain-driven power cuts hit mobile base stations.

The package reads a regulator's base-station registry, hourly weather exports
and a topic of JSON power-loss alarms; it cleans and profiles the inputs,
scores each station-hour by rain risk, encodes and decodes alarms, aggregates
them into hourly impact per municipality (the same code in batch and in
Structured Streaming), writes the results to tables and answers the reporting
queries a monitoring dashboard needs.

Layout:

* ``functions``  - Column expressions (parsing, time, risk tiers, codec helpers)
* ``operators``  - DataFrame -> DataFrame transforms, no I/O
* ``sources``    - readers and writers (files, topic records, tables)
* ``streaming``  - micro-batch sinks and the long-running monitor
* ``plans``      - whole jobs that take a session and a data folder
"""

from stormwatch.session import configure

__all__ = ["configure"]
