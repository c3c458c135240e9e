"""hoopcast: a Spark-native engine for forecasting head-to-head basketball games.

Landed listing pages are parsed into results and schedules, loaded
incrementally into append-only tables, turned into home and away team
features, scored by logistic regression stacked on Gaussian naive Bayes,
and reported as a forecast board and a trailing-accuracy table.

Subpackages:

* ``sources``   -- reading and writing tables, landed pages and HTML rows
* ``functions`` -- column expressions (cleaning, parsing, formatting)
* ``operators`` -- DataFrame-to-DataFrame steps (listing, features, model,
  reports, ingestion, backtest)
* ``plans``     -- whole jobs: the nightly cycle, backlog replay, rebuilds,
  and the named jobs over a folder of tables
* ``streaming`` -- the Structured Streaming form of the nightly load
"""

__version__ = "0.1.0"
