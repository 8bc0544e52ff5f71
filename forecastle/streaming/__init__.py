"""Incremental jobs on Structured Streaming: staging extract rows as files land and ingesting
weather responses into the stored history. Both run with ``availableNow`` triggers, keep their
progress in a checkpoint and can stop and restart at any point."""
