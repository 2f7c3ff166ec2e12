"""featurelab: feature engineering, profiling, modelling and image-table jobs on Spark.

The package is organised by what a module contributes to a job:

- ``sources``: table readers with declared schemas, file sinks and the model store.
- ``functions``: column expressions shared by many jobs.
- ``operators``: DataFrame-to-DataFrame building blocks (rollups, profiles, fitted
  transforms, splits, metrics, models, sequences, pixel and symbol tables).
- ``plans``: end-to-end jobs over the credit, explorer, particle, digit and music tables.
- ``streaming``: incremental versions of jobs whose input keeps arriving.
"""

__version__ = "0.1.0"
