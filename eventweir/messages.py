"""Log messages for the ingestion job. The log reports match these exact strings."""

LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"

JOB_STARTING = "Job starting"
STREAMS_RUNNING = "Streams running"
STOP_REQUESTED = "Stop requested"
JOB_STOPPED = "Job stopped cleanly"
JOB_FAILED = "Job failed"

STORING = "Batch %s: storing %s rows"
STORED = "Batch %s: stored"
NOTHING_TO_STORE = "Batch %s: nothing to store"
QUARANTINING = "Batch %s: quarantining %s rows"
NOTHING_TO_QUARANTINE = "Batch %s: nothing to quarantine"
WRITING_DEAD_LETTERS = "Batch %s: keeping %s malformed lines"

# Logged by a producer for each landing file, with the file name and event count.
FILE_WRITTEN = "Wrote %s holding %s events"
