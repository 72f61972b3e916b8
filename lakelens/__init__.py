"""lakelens: a PySpark data-lake analytics library.

It turns raw feed pages, catalogue exports and yearly player files into typed
tables, lands daily snapshots in a raw zone, and publishes analysis tables built
from reusable DataFrame operators. Every operator is a plain
``DataFrame -> DataFrame`` function, so Catalyst sees one declarative plan and
chooses joins, partial aggregation and pushdown itself.
"""

__version__ = "0.1.0"
