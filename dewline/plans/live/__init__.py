"""Streaming jobs run over a replayed table, with reference SQL for their final results."""
