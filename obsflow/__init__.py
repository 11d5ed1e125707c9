"""obsflow: refine dated observations of many time series on Spark.

Raw feeds (HTTP JSON responses and landed CSV lines) are decoded, typed and
reduced to one current value per series and date, then summarised into
period means, variations, moving windows and quality reports.  Every step is
a DataFrame transformation that runs on executors; nothing is collected to
the driver.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Ship this package's functions to executors by value, so that pandas
# functions and partition functions run even where the package is not
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
