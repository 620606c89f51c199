"""Turn text logs into tables of ordered, timestamped messages with Spark."""

import sys

from pyspark import cloudpickle

from logsluice.config.aliases import AliasSpec, ConfigError
from logsluice.config.reader import ReaderConfig

__all__ = ["AliasSpec", "ConfigError", "ReaderConfig"]

# Pickle by value so that the few Python helpers used in tasks are serialized with them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
