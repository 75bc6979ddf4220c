"""Vegetation height mapping from spaceborne lidar and satellite imagery, as Spark jobs.

Lidar shots are filtered into a cell-partitioned Parquet store and queried by study area;
optical, radar, elevation and land-cover rasters are held as pixel tables, composited,
warped and sampled with joins; MLlib tree ensembles learn heights from the shots and score
every pixel; validation and profiling jobs summarise the results.

Layout:

- ``sylva.sources``: table schemas and loaders, the cell store, CSV and JSON exchange.
- ``sylva.functions``: column expressions (cells, projections, seeded draws, statistics).
- ``sylva.operators``: DataFrame-in, DataFrame-out operators.
- ``sylva.plans``: jobs that read the tables under a root folder and run the operators.
- ``sylva.streaming``: the resumable ingest stream.
"""

__version__ = "0.1.0"
