"""Log reporting, web crawling and search indexing as PySpark jobs."""

import sys

from pyspark import cloudpickle

from netloft.session import build_session, configure

__all__ = ["build_session", "configure"]

# Pickle the few Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
