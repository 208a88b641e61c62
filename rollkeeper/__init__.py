"""Member eligibility status on PySpark.

Sponsors deliver member feeds. The status job compares each feed with the current table, upserts
the members whose status changed and appends their records to a history table. The package also
provides audits, repairs, analytics, models and streaming services on the same tables.
"""

__version__ = "0.1.0"
