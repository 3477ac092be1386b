"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents (``doc_id``, ``text``, ``lang``,
``source``) or web pages (``page_id``, ``url``, ``html``); ``queries`` applies them to the
tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so this package needs to be
# installed only where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
