"""GWAS summary statistics and SNP heritability on Spark.

* ``functions``: column expressions.
* ``sources``: readers and writers.
* ``operators``: DataFrame transformations, keyed by study.
* ``jobs``: workflows that chain operators, log warnings and write results.
* ``streaming``: streaming versions of the batch workflows.
* ``plans``: named queries over a directory of Parquet tables.
* ``commands``: end-to-end entry points, also available through ``python -m heritor``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
