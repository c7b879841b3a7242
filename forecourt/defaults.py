"""Default dates for the query functions.

Jobs never read the system clock, so their results are reproducible. The CLI passes the current
time as the run time.
"""

from datetime import date, datetime

# Timestamp for audit columns, and the reference date for birth dates, due dates and ages.
RUN_TIME = datetime(2026, 3, 28)

# In an incremental run, rows created before this time are historical; the rest form the new batch.
CUTOVER = datetime(2026, 1, 1)

# Train/test split dates: each model is trained on data before its cutoff and evaluated on later data.
SALES_CUTOFF = date(2025, 7, 1)
LAPSE_CUTOFF = date(2025, 3, 28)
FORECAST_CUTOFF = date(2026, 2, 28)
COMPANY_CUTOFF = date(2025, 1, 1)
