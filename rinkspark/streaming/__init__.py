"""Structured Streaming versions of the incremental jobs.

Each job reads its landed table as a file stream, applies every
micro-batch to warehouse tables through ``foreachBatch`` and keeps its
progress in a checkpoint on shared storage, so it survives stops,
restarts and lost executors.  Every batch update is idempotent (a
replayed batch gives the same tables), which turns the sink's
at-least-once delivery into exactly-once results.
"""

from rinkspark.streaming.jobs import (game_log_stream_clean, injury_page_stream_episodes, pressure_spells_stream,
                                      schedule_stream_upsert, shot_stream_mart)

__all__ = ["schedule_stream_upsert", "shot_stream_mart", "game_log_stream_clean", "injury_page_stream_episodes",
           "pressure_spells_stream"]
