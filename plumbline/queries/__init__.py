"""Predefined reports. Each takes a SparkSession and a directory of `<table>.parquet` inputs.

Reports that write data run their job in a new scratch directory and return the written output.
Each module has a companion `<module>_sql` with an independent DuckDB SQL implementation, and
the tests compare the results of the two.
"""

from datetime import date

# Date-dependent reports accept an `as_of` argument to override this default.
DEFAULT_AS_OF = date(2025, 12, 31)
