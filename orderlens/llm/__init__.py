"""Training-data operators: copies, passages, secrets, languages, quality, mixing, tokens, vectors.

Functions of this package that run in Python workers travel with the job, so
executors need Python and the libraries used, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
