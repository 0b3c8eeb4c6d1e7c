"""tidecast: daily business time-series preparation and forecasting on Spark.

The package turns a raw daily sales feed (one row per delivered record, keyed by
store and product) into a clean, gap-free history, a wide feature table over the
history plus a future calendar, tuned gradient-boosted forecasts and their
explanations.  Every step is a DataFrame-to-DataFrame function that runs per
series, so the same code serves one series or millions of them.

Layout:

* ``sources``   - typed readers, validation, quarantine and writers.
* ``functions`` - column expressions (calendar parts, version ordering, maths).
* ``operators`` - the building blocks: repair, timeline, windows, signals,
  profiles, splits, metrics, boosting and attribution.
* ``plans``     - composite jobs built from the operators.
* ``streaming`` - incremental and streaming maintenance of the derived tables.
"""

import sys

from pyspark import cloudpickle

SERIES_KEYS = ("store_id", "product_id")
DATE_COL = "sale_date"
TARGETS = ("revenue", "cogs")

# Functions that run on executors travel with the job, so the package need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
