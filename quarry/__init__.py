"""quarry: batch data-mining operators and jobs on Spark SQL and MLlib.

Sub-packages:
  sources    readers for delimited text, tagged wire files and edge lists; sinks
  functions  column expressions (lenient parsing, text cleaning, label maps)
  operators  reusable DataFrame -> DataFrame operators (profiling, text,
             similarity, linear algebra, graphs, features, models, metrics)
  plans      the batch jobs that bind operators to the workload tables
  streaming  the same jobs kept current over a stream of arriving rows
"""

__version__ = "0.1.0"
