"""Models for scoring, forecasting, clustering and topic discovery.

Each model first aggregates the reports in Spark to counts that are its sufficient statistics, and
fits on those, so iterative training never rescans the raw table.
"""

# Models are trained on data before this year and evaluated on the rest.
HOLDOUT_YEAR = 2017
