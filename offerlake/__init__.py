"""offerlake: Spark jobs that ingest paged job-offer search feeds into a daily NDJSON landing zone.

The library turns the recorded responses of paged search APIs (offset-range paging and page-number
paging) into landed daily batches, and audits both the fetches and the landing zone, all as DataFrame
operations over every feed and day at once.
"""

import sys

from pyspark import cloudpickle

# The few Python helpers that run on executors (the JSON line encoder, the field-path walker) are
# shipped by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
