"""annolytics: analytics for text labelled by panels of annotators, as Spark jobs.

Stateless operators are ``DataFrame -> DataFrame`` functions in
:mod:`annolytics.operators`; readers and writers live in
:mod:`annolytics.sources`; reusable column expressions in
:mod:`annolytics.functions`; end-to-end jobs over a folder of tables in
:mod:`annolytics.plans`; the streaming vote in :mod:`annolytics.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (the few Arrow UDFs) by value, so
# executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
