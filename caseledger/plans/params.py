"""Default parameters of the jobs, fixed so that reruns give the same tables."""

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F

# The instant a run is stamped with (scraped_at / updated_at) and the "now"
# of staleness scores, unless a caller passes its own.
RUN_TS = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
# Year whose frontier and candidates the default run computes.
RUN_YEAR = "2025"
# Candidate serials generated per subdivision by a default run.
CANDIDATES_PER_SUBDIVISION = 1000
# Re-fetch key lists are written for these courts.
REFETCH_COURTS = ("civil", "chancery")
# Crawl alarm limits: more than 50 outstanding misses or 20 failures stops a crawl.
MISS_LIMIT = 50
FAILURE_LIMIT = 20
# Time budget of a crawl from its first fetch, in seconds.
TIME_LIMIT_S = 21600


def ts(value: datetime | None = None) -> Column:
    return F.lit(value or RUN_TS).cast("timestamp")
