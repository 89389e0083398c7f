"""Starcast predicts the star rating a user would give a business from a review site's raw records.

``functions`` contains column expressions, ``sources`` handles I/O, ``operators`` contains DataFrame
transformations, and ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""
