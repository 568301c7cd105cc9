"""Exact geospatial searches that avoid a cross join.

Point positions are stored in the `at` column. Identical positions are deduplicated first, and each
search also handles dense areas in aggregate, so the cost stays subquadratic even if a third of all
cities share one position or one town.
"""
