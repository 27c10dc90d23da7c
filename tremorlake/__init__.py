"""An Apache Spark pipeline that ingests seismic events, enriches them with weather data and builds dashboards."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
