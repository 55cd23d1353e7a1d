"""finpanel: firm and industry financial ratio panels on Apache Spark.

The library links annual company statements to monthly security prices
through date-bounded identifier links, computes 33 valuation,
profitability, activity, leverage and liquidity ratios per company and
fiscal year-end, classifies every company into an industry from
four-digit code ranges, and aggregates the ratios into industry-year
panels of means or exact medians.  Every step is a composable DataFrame
transformation made of Spark built-ins.

Subpackages
-----------
functions   Column -> Column helpers (IEEE division, null-skipping sums, dates).
sources     Declared input schemas, readers, the taxonomy text reader,
            the JDBC extract and the panel store.
operators   DataFrame -> DataFrame steps: screens, linking, deduplication,
            lags, taxonomy parsing and lookup, ratios, aggregates, reports.
plans       End-to-end jobs that compose the operators over a folder of
            input tables, plus DuckDB reference SQL used by the tests.
streaming   Structured Streaming ingestion and incremental maintenance.
"""

from finpanel.constants import RATIO_NAMES, RATIO_FAMILIES

__all__ = ["RATIO_NAMES", "RATIO_FAMILIES"]
