"""Fixed run parameters of the catalogue queries (clock values passed to the jobs)."""

from datetime import datetime, timezone

# Load time stamped on every raw and staged row of a catalogue run.
LOADED_AT = datetime(2026, 7, 1, 6, 0, tzinfo=timezone.utc)
# Load time of a run a month before it.
EARLIER_LOADED_AT = datetime(2026, 6, 1, 6, 0, tzinfo=timezone.utc)
# Check time of the quality audit; also "now" for future-dated sales.
CHECKED_AT = datetime(2026, 7, 1, 0, 0, tzinfo=timezone.utc)
# Cursor used by the incremental extract and as every feed's first stored cursor.
SINCE = datetime(2026, 6, 1, 0, 0, tzinfo=timezone.utc)
PAGE_SIZE = 1000
