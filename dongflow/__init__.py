"""dongflow: where people arrive, stay and spend, per administrative neighbourhood.

The package turns three raw city feeds (subway alightings, estimated hourly
population, quarterly card sales) plus station and market reference tables into
aligned daily and quarterly marts, and from those into rankings, types, service
mixes, evidence tables and audits. Every step is a Spark DataFrame plan; nothing
is collected to the driver.

Sub-packages:

* ``functions`` - column expressions (lenient parsing, quarters, bands, ratios).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``sources``   - readers and writers for raw feeds and result folders.
* ``plans``     - the domain tables, analyses, audits and whole jobs.
* ``streaming`` - incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
