"""panelkit: entity-by-period panel analytics on Spark.

Raw administrative records (fixed-width agency files, report sheets, landed
JSON payloads, episode microdata) are reduced to one row per entity and
period, joined into an analysis panel, profiled and modelled. Every step is
a DataFrame-in, DataFrame-out function so that Catalyst plans the whole chain.

Sub-packages:

- ``sources``   readers for raw formats and the table sinks
- ``functions`` Column expressions (cleaning, parsing, ratios, classes)
- ``operators`` generic filters, joins, aggregates, windows and orderings
- ``plans``     the domain pipelines that compose the operators
- ``models``    feature frames, linear inference and MLlib model evaluation
- ``streaming`` incremental maintenance of the episode counts
- ``jobs``      ready-to-run jobs over a folder of source tables
"""

__version__ = "0.1.0"
