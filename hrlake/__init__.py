"""hrlake: workforce warehouse analytics and SQL-corpus jobs on Apache Spark.

Modules:
    schema      declared table specs (columns, types, length limits, keys)
    session     session helpers (shared work folder, recommended settings)
    sources     table reads and writes, script-folder reader, snapshot writer
    functions   column expressions (whitespace stripping, keyword casing, ...)
    operators   reusable DataFrame operators (checks, rounding, numbering, ...)
    plans       the reports and jobs, each a function of DataFrames
    streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
