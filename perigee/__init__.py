"""Incremental ELT for asteroid close approaches, built on PySpark.

JSON API responses are landed, decoded and merged through bronze, silver and gold
Parquet tables. `functions`, `operators` and `sources` are the building blocks; `plans` and
`streaming` load the lake; `audits`, `reports` and `models` read it.
"""

__version__ = "0.1.0"
