"""Preparation of language-model training data from text, page, chat and
embedding tables.

Each module holds one operator (DataFrame in, DataFrame out) and a job that
runs it on a folder of tables.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so those need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
