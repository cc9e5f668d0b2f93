"""Building blocks composed by the jobs in ``tidewater.plans``."""

from tidewater.operators.durations import micros_of
from tidewater.operators.scan import Scan, bucket_for, keyed_scan, last_where
from tidewater.operators.lookback import distinct_in_partitions, with_lookback
from tidewater.operators.windows import windowed_agg, global_sessions
from tidewater.operators.joins import asof_join, interval_join
from tidewater.operators.recent import keyed_last_n
from tidewater.operators.quality import route

__all__ = [
    "micros_of",
    "Scan",
    "bucket_for",
    "keyed_scan",
    "last_where",
    "with_lookback",
    "distinct_in_partitions",
    "windowed_agg",
    "global_sessions",
    "asof_join",
    "interval_join",
    "keyed_last_n",
    "route",
]
