"""Registry of streaming jobs, keyed by name."""

from millrace.streaming.events import EVENT_SESSIONS_STREAM, HOURLY_COUNTS_STREAM
from millrace.streaming.feeds import NUTRITION_STREAM, PETS_STREAM
from millrace.streaming.replication import REPLICATION_STREAMS, SUPPORT_STATS_STREAM
from millrace.streaming.temperature import EXTREME_DAYS_STREAM, ROOM_WINDOWS_STREAM

STREAM_JOBS = {
    job.name: job
    for job in (
        PETS_STREAM,
        NUTRITION_STREAM,
        *REPLICATION_STREAMS.values(),
        SUPPORT_STATS_STREAM,
        EXTREME_DAYS_STREAM,
        ROOM_WINDOWS_STREAM,
        HOURLY_COUNTS_STREAM,
        EVENT_SESSIONS_STREAM,
    )
}
