"""snapwatch: availability-watch and spend-target analytics on Spark.

The library turns landed web responses into alerts (board posts, tee-time
slots, premium cinema screens, shop restocks), replays chat command logs into
parameters and measures card spend against monthly targets, for many watches
and owners at once.  Every operator is a plain function from DataFrames to a
DataFrame, so jobs compose with ``DataFrame.transform``.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship the few Python functions that run inside tasks (HTML parsing, the
    # sticky walk, streaming state) by value, so executors need no install.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
