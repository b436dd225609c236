"""Turn a table of documents into training data: filter, deduplicate, decontaminate, score and mix it.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. It ignores
any columns it does not explicitly use, so extra input columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors do not need the package installed. Task code uses nothing outside this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
