"""Default reporting periods for the built-in queries."""

from wardledger.functions.dates import ReportWindow

QUARTER = ReportWindow.parse("2024-10-01", "2024-12-31")
PREVIOUS_QUARTER = ReportWindow.parse("2024-07-01", "2024-09-30")
YEAR = ReportWindow.parse("2024-01-01", "2024-12-31")

# From the first day of the central care records to the end of the current quarter.
FULL_HISTORY = ReportWindow.parse("2023-01-01", "2024-12-31")
