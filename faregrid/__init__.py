"""faregrid: a taxi-trip warehouse and replenishment planner on PySpark.

``functions`` holds column expressions, ``operators`` DataFrame-to-DataFrame
steps, ``sources`` reads, writes and versioned tables, ``plans`` the jobs
over an input folder, and ``streaming`` the jobs over arriving files.
"""

__version__ = "0.1.0"
