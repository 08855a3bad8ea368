"""Training data preparation for language models: cleaning, deduplication, mixing, counting, packing and search.

The rest of the library does not depend on this package. :mod:`ceteris.llm.jobs` applies each operator
to a directory of tables. See this package's ``README.md`` for an overview.
"""
