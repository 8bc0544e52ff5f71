"""forecastle: prepare, backtest and forecast large collections of daily price series on Spark.

Every operator is a plain function from DataFrame to DataFrame, so jobs chain with
``DataFrame.transform``. Packages:

- ``functions``: column expressions (date parsing, symbol forms, business-day arithmetic).
- ``sources``: table scans, staging snapshots, fold and result writers, manifests.
- ``operators``: cleaning, calendar grids, gap filling, scaling, folds, models, scoring,
  model selection, registry views and weather flattening.
- ``plans``: end-to-end jobs and the named query catalog.
- ``streaming``: incremental staging of extract rows and weather responses.
"""

__version__ = "0.1.0"
