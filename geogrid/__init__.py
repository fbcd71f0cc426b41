"""geogrid: spatial and space-time analytics of located events on Spark.

The package is organised by role:

* ``geogrid.functions`` - column expressions (text parsing, projections, bit keys);
* ``geogrid.sources``   - readers that turn raw tables and files into typed DataFrames;
* ``geogrid.operators`` - DataFrame-to-DataFrame operators (grids, joins, geometry, rasters);
* ``geogrid.sinks``     - writers (CSV reports, PNG and SVG tile tables);
* ``geogrid.plans``     - the end-to-end analyses, each a function of (spark, tables_dir);
* ``geogrid.streaming`` - the same analyses kept current over a stream of trip records.

* ``geogrid.llm``       - preparation of text, chat and vector data for training (optional).

Functions return DataFrames. Some run small jobs first, to size a join, read an extent or write
a checkpoint; only aggregates of bounded size reach the driver.
"""

__version__ = "0.1.0"
