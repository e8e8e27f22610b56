"""The default as-of timestamp for reports.

The library never reads the system clock. Jobs take the current time as a parameter, so reruns and task retries
return the same rows. Like all stored timestamps, the as-of timestamp is timezone-naive UTC.
"""

from datetime import datetime

# The last second of the sample logs. Pass `as_of` to a job to report on a different time.
DEFAULT_AS_OF = datetime(2024, 1, 30, 23, 59, 59)
