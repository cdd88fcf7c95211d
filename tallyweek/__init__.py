"""Spark jobs that turn a question-and-answer site's dumps and crawled pages into research data."""

import sys

from pyspark import cloudpickle

# Pickle this package's UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
