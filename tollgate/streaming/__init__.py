"""Structured Streaming jobs. Each reads newly arrived files with a declared schema, keeps its
progress in a checkpoint folder and writes through an idempotent sink, so a stopped or failed
run resumes without losing or repeating rows."""
