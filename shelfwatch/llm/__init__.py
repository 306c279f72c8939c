"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Conventions shared by all operators:

- A corpus is a DataFrame with an integer id column and a text column, named `doc_id` and `text` by default.
- Output columns overwrite input columns of the same name. All other columns pass through regardless of name, unless
  an operator documents its full output schema.
- Texts are never truncated. Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared scratch space, so losing an executor only reruns its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
