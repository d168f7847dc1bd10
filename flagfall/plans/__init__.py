"""Jobs that write to the lake: pipeline stages, refreshes, replays and maintenance."""
