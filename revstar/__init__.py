"""Review analytics on Spark.

Normalises a review site's raw entity exports into relational tables, keeps them
corrected and consistent, answers rating, category, city and seasonality questions,
computes similarity and correlation statistics, and runs a sentiment pipeline
(text features, lexicon scoring, classifier training and error analysis).

Every job is a DataFrame plan: fact rows stay on the executors, and the only values
that reach the driver are single aggregate rows or lists of a checked, bounded size.
"""

__version__ = "0.1.0"
