"""Menu and sales profitability analytics on Spark DataFrames.

The library cleans a restaurant chain's raw exports (menus, till order lines,
waste logs, staff rosters, bookings and point-of-sale exports), builds the
per-item profit table of every site, and derives from it classifications,
what-if scenarios, ranked risks and opportunities, time-of-day and staff
performance, and data-quality scores.  Every operator is a function from
Spark DataFrames to Spark DataFrames; :mod:`menulytics.reports` exposes one
ready-made job per report, taking a session and the folder holding the
exported tables.
"""

import sys

from pyspark import cloudpickle

from menulytics.config import AnalysisConfig

# Python functions the library runs on executors (the category matcher, the
# streaming state function) are shipped with their code, so executors need
# not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["AnalysisConfig"]
