"""boxline: basketball box-score analytics on Spark DataFrames.

The package cleans raw box-score deliveries, builds team-game and
team-season feature tables and standings, reconciles the sources against
each other, and fits the statistical models that explain winning.  Every
operator takes and returns Spark DataFrames; per-group analyses run over
all teams and seasons in one distributed job.
"""

__version__ = "0.1.0"
