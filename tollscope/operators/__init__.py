"""DataFrame-to-DataFrame transformations.

Trip operators take trips in the unified schema, so the caller chooses the fleet, the period, and raw or
clean input. They pre-aggregate trips, so joins and windows process one row per zone, route or day.
"""
