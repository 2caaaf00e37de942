"""Streaming jobs that incrementally update stored results as files arrive.

None of the jobs uses a watermark. Trips can arrive months late, and a single row dated years in the
future would advance the watermark past all valid rows. Instead, state is bounded by the number of
calendar periods, or kept in the result table itself.
"""
